WITH clock AS (SELECT max(start_time) AS as_of FROM streamed_five_minute),
live AS (
    SELECT
        location,
        max(start_time) AS start_time,
        arg_max(avg_traffic_count, start_time) AS avg_traffic_count,
        arg_max(max_traffic_count, start_time) AS max_traffic_count,
        arg_max(min_traffic_count, start_time) AS min_traffic_count,
        arg_max(data_points, start_time) AS data_points
    FROM streamed_five_minute
    WHERE location IS NOT NULL AND start_time >= (SELECT as_of FROM clock) - INTERVAL 2 HOUR
    GROUP BY location
),
trend AS (
    SELECT location, arg_max(avg_traffic_count, start_time) AS hourly_avg
    FROM streamed_hourly
    WHERE start_time >= (SELECT as_of FROM clock) - INTERVAL 24 HOUR
    GROUP BY location
)
SELECT * FROM live LEFT JOIN trend USING (location)
