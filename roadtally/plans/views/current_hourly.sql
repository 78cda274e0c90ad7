-- The newest version of each stored hour.
SELECT * EXCLUDE (batch_id)
FROM hourly_traffic_summary
QUALIFY row_number() OVER (PARTITION BY start_time, location ORDER BY batch_id DESC) = 1
