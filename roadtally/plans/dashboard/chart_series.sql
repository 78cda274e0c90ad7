SELECT
    chart,
    location,
    start_time,
    (row_number() OVER (PARTITION BY chart, location ORDER BY start_time))::INTEGER AS point_number,
    avg_traffic_count
FROM (
    SELECT 'live' AS chart, * FROM current_five_minute
    WHERE start_time >= (SELECT as_of FROM dashboard_clock) - INTERVAL 2 HOUR
    UNION ALL BY NAME
    SELECT 'trend' AS chart, * FROM current_hourly
    WHERE start_time >= (SELECT as_of FROM dashboard_clock) - INTERVAL 24 HOUR
)
