SELECT
    location,
    max(start_time) AS start_time,
    arg_max(end_time, start_time) AS end_time,
    arg_max(avg_traffic_count, start_time) AS avg_traffic_count,
    arg_max(max_traffic_count, start_time) AS max_traffic_count,
    arg_max(min_traffic_count, start_time) AS min_traffic_count,
    arg_max(data_points, start_time) AS data_points
FROM recent_five_minute
WHERE location IS NOT NULL
GROUP BY location
