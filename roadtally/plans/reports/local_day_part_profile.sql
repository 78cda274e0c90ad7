WITH iana_zones AS (
    -- DuckDB also lists abbreviations and SystemV names that are not IANA zones.
    SELECT name
    FROM pg_timezone_names()
    WHERE name NOT LIKE 'SystemV/%'
        AND (length(name) <> 3 OR name IN ('CET', 'EET', 'EST', 'GMT', 'HST', 'MET', 'MST', 'PRC', 'ROC', 'ROK', 'WET'))
),
localised AS (
    SELECT district, location, value, "timestamp" AT TIME ZONE coalesce(name, 'UTC') AS wall_time
    FROM measured_traffic
    JOIN sensor_sites USING (location)
    LEFT JOIN iana_zones ON name = time_zone
)
SELECT
    district,
    isodow(wall_time) >= 6 AS weekend,
    CASE
        WHEN hour(wall_time) BETWEEN 7 AND 9 OR hour(wall_time) BETWEEN 17 AND 19 THEN 'rush'
        WHEN hour(wall_time) NOT BETWEEN 6 AND 21 THEN 'night'
        ELSE 'normal'
    END AS day_part,
    avg(value) AS avg_traffic_count,
    count(*) AS data_points,
    count(DISTINCT location) AS locations
FROM localised
GROUP BY ALL
