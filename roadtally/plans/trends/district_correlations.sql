SELECT
    district,
    location,
    count(*) AS common_hours,
    CASE
        WHEN var_pop(standing) > 0 AND var_pop(neighbours) > 0 THEN corr(standing, neighbours)
    END AS correlation
FROM (
    SELECT *, avg(standing) OVER rest_of_district AS neighbours
    FROM (SELECT *, percent_rank() OVER (PARTITION BY location ORDER BY avg_traffic_count) AS standing FROM hourly_means)
    JOIN sensor_sites USING (location)
    WHERE district IS NOT NULL
    WINDOW rest_of_district AS (
        PARTITION BY district, start_time ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
    )
)
WHERE neighbours IS NOT NULL
GROUP BY district, location
HAVING count(*) >= 24
