SELECT
    location,
    coalesce(avg(avg_traffic_count) FILTER (hour(utc_time) = 0), 0) AS h00,
    coalesce(avg(avg_traffic_count) FILTER (hour(utc_time) = 1), 0) AS h01,
    coalesce(avg(avg_traffic_count) FILTER (hour(utc_time) = 2), 0) AS h02,
    coalesce(avg(avg_traffic_count) FILTER (hour(utc_time) = 3), 0) AS h03,
    coalesce(avg(avg_traffic_count) FILTER (hour(utc_time) = 4), 0) AS h04,
    coalesce(avg(avg_traffic_count) FILTER (hour(utc_time) = 5), 0) AS h05,
    coalesce(avg(avg_traffic_count) FILTER (hour(utc_time) = 6), 0) AS h06,
    coalesce(avg(avg_traffic_count) FILTER (hour(utc_time) = 7), 0) AS h07,
    coalesce(avg(avg_traffic_count) FILTER (hour(utc_time) = 8), 0) AS h08,
    coalesce(avg(avg_traffic_count) FILTER (hour(utc_time) = 9), 0) AS h09,
    coalesce(avg(avg_traffic_count) FILTER (hour(utc_time) = 10), 0) AS h10,
    coalesce(avg(avg_traffic_count) FILTER (hour(utc_time) = 11), 0) AS h11,
    coalesce(avg(avg_traffic_count) FILTER (hour(utc_time) = 12), 0) AS h12,
    coalesce(avg(avg_traffic_count) FILTER (hour(utc_time) = 13), 0) AS h13,
    coalesce(avg(avg_traffic_count) FILTER (hour(utc_time) = 14), 0) AS h14,
    coalesce(avg(avg_traffic_count) FILTER (hour(utc_time) = 15), 0) AS h15,
    coalesce(avg(avg_traffic_count) FILTER (hour(utc_time) = 16), 0) AS h16,
    coalesce(avg(avg_traffic_count) FILTER (hour(utc_time) = 17), 0) AS h17,
    coalesce(avg(avg_traffic_count) FILTER (hour(utc_time) = 18), 0) AS h18,
    coalesce(avg(avg_traffic_count) FILTER (hour(utc_time) = 19), 0) AS h19,
    coalesce(avg(avg_traffic_count) FILTER (hour(utc_time) = 20), 0) AS h20,
    coalesce(avg(avg_traffic_count) FILTER (hour(utc_time) = 21), 0) AS h21,
    coalesce(avg(avg_traffic_count) FILTER (hour(utc_time) = 22), 0) AS h22,
    coalesce(avg(avg_traffic_count) FILTER (hour(utc_time) = 23), 0) AS h23
FROM hourly_means
GROUP BY location
