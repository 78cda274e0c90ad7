SELECT
    time_bucket(INTERVAL 1 HOUR, "timestamp") AS start_time,
    start_time + INTERVAL 1 HOUR AS end_time,
    location,
    avg(value) AS avg_traffic_count,
    count(value) AS data_points
FROM streamed_traffic
GROUP BY start_time, location
