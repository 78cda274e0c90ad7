SELECT
    time_bucket(INTERVAL 5 MINUTE, "timestamp") - to_minutes(minutes_back) AS start_time,
    start_time + INTERVAL 15 MINUTE AS end_time,
    location,
    avg(value) AS avg_traffic_count,
    max(value) AS max_traffic_count,
    min(value) AS min_traffic_count,
    count(value) AS data_points
FROM (SELECT *, unnest([0, 5, 10]) AS minutes_back FROM streamed_traffic)
GROUP BY start_time, location
