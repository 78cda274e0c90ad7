-- The one row of figures at the top of the dashboard.
WITH live AS (
    SELECT * FROM current_five_minute WHERE start_time >= (SELECT as_of FROM dashboard_clock) - INTERVAL 2 HOUR
),
trend AS (
    SELECT * FROM current_hourly WHERE start_time >= (SELECT as_of FROM dashboard_clock) - INTERVAL 24 HOUR
),
latest AS (
    SELECT
        max(start_time) AS newest_start,
        arg_max(avg_traffic_count, start_time) AS newest_mean,
        arg_max(data_points, start_time) AS newest_count
    FROM live
    WHERE location IS NOT NULL
    GROUP BY location
)
SELECT
    (SELECT as_of FROM dashboard_clock) AS as_of,
    avg(newest_mean) AS avg_traffic,
    stddev_samp(newest_mean) AS std_traffic,
    count(*) AS active_locations,
    CASE WHEN count(*) = (SELECT count(*) FROM sensor_sites) THEN 'All Online' ELSE 'Some Offline' END AS status,
    coalesce(sum(newest_count), 0)::BIGINT AS total_data_points,
    strftime(max(newest_start) AT TIME ZONE 'UTC', '%H:%M:%S') AS last_update,
    (SELECT count(*) FROM live) AS five_minute_records,
    (SELECT count(*) FROM trend) AS hourly_records
FROM latest
