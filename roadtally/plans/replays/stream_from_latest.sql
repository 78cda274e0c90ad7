SELECT
    time_bucket(INTERVAL 5 MINUTE, "timestamp") AS start_time,
    start_time + INTERVAL 5 MINUTE AS end_time,
    location,
    avg(value) AS avg_traffic_count,
    max(value) AS max_traffic_count,
    min(value) AS min_traffic_count,
    count(value) AS data_points
FROM streamed_traffic
WHERE arrived_at > (SELECT max(arrived_at) FROM sensor_messages) - INTERVAL 2 HOUR
GROUP BY start_time, location
