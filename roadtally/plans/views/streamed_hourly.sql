-- The topic's hourly summary when nothing is late.
SELECT
    time_bucket(INTERVAL 1 HOUR, "timestamp") AS start_time,
    start_time + INTERVAL 1 HOUR AS end_time,
    location,
    avg(value) AS avg_traffic_count
FROM streamed_traffic
GROUP BY start_time, location
