SELECT
    location,
    isodow(utc_time)::INTEGER AS weekday,
    hour(utc_time)::INTEGER AS hour_of_day,
    count(*) AS data_points,
    count(DISTINCT utc_time::DATE) AS "days",
    avg(value) AS avg_traffic_count,
    stddev_samp(value) AS std_traffic_count
FROM measured_traffic
GROUP BY ALL
