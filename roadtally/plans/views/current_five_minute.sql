-- The newest version of each stored 5-minute window.
SELECT * EXCLUDE (batch_id)
FROM realtime_traffic_summary
QUALIFY row_number() OVER (PARTITION BY start_time, location ORDER BY batch_id DESC) = 1
