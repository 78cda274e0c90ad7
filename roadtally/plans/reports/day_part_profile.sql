SELECT
    location,
    CASE
        WHEN hour(utc_time) BETWEEN 7 AND 9 OR hour(utc_time) BETWEEN 17 AND 19 THEN 'rush'
        WHEN hour(utc_time) NOT BETWEEN 6 AND 21 THEN 'night'
        ELSE 'normal'
    END AS day_part,
    avg(value) AS avg_traffic_count,
    max(value) AS max_traffic_count,
    min(value) AS min_traffic_count,
    count(value) AS data_points
FROM archived_traffic
GROUP BY ALL
