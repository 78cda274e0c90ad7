SELECT
    'realtime_traffic_summary' AS table_name,
    true AS present,
    count(*) AS stored_rows,
    count(DISTINCT (start_time, location)) AS current_rows,
    count(*) = 0 AS is_empty
FROM realtime_traffic_summary
WHERE start_time >= (SELECT as_of FROM dashboard_clock) - INTERVAL 2 HOUR
UNION ALL
SELECT 'hourly_traffic_summary', true, count(*), count(DISTINCT (start_time, location)), count(*) = 0
FROM hourly_traffic_summary
WHERE start_time >= (SELECT as_of FROM dashboard_clock) - INTERVAL 24 HOUR
UNION ALL
SELECT 'absent_summary', false, 0, 0, true
