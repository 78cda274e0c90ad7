SELECT
    start_time,
    district,
    count(*) AS active_locations,
    sum(data_points)::BIGINT AS total_data_points,
    avg(avg_traffic_count) AS avg_traffic,
    stddev_samp(avg_traffic_count) AS std_traffic
FROM streamed_five_minute
LEFT JOIN sensor_sites USING (location)
WHERE location IS NOT NULL
GROUP BY ALL
