SELECT *, count(DISTINCT batch_id) OVER same_window AS versions, count(*) OVER same_window AS stored_rows
FROM (
    SELECT 'five_minute' AS grain, * FROM realtime_traffic_summary
    UNION ALL BY NAME
    SELECT 'hourly' AS grain, * FROM hourly_traffic_summary
)
WINDOW same_window AS (PARTITION BY grain, start_time, location)
QUALIFY row_number() OVER (same_window ORDER BY batch_id DESC) = 1
