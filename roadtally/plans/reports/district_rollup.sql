SELECT
    utc_time::DATE AS "day",
    ['location', 'district', 'network'][1 + grouping(district) + grouping(location)] AS "level",
    district,
    location,
    count(*) AS data_points,
    avg(value) AS avg_traffic_count,
    max(value) AS max_traffic_count,
    count(DISTINCT location) AS locations
FROM measured_traffic
LEFT JOIN sensor_sites USING (location)
GROUP BY "day", ROLLUP (district, location)
