WITH located AS (SELECT * FROM current_five_minute WHERE location IS NOT NULL),
ticks AS (
    SELECT DISTINCT start_time AS tick FROM located WHERE start_time = time_bucket(INTERVAL 5 MINUTE, start_time)
),
latest AS (
    SELECT tick, arg_max(avg_traffic_count, start_time) AS newest_mean, arg_max(data_points, start_time) AS newest_count
    FROM ticks
    JOIN located ON start_time BETWEEN tick - INTERVAL 2 HOUR AND tick
    GROUP BY tick, location
)
SELECT
    tick,
    count(*) AS active_locations,
    avg(newest_mean) AS avg_traffic,
    stddev_samp(newest_mean) AS std_traffic,
    sum(newest_count)::BIGINT AS total_data_points
FROM latest
GROUP BY tick
