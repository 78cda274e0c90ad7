SELECT
    location,
    max("timestamp") AS last_seen,
    first(value ORDER BY "timestamp" DESC, value DESC) FILTER (value IS NOT NULL) AS last_value,
    count(*) AS readings,
    max("timestamp") >= max(max("timestamp")) OVER () - INTERVAL 2 HOUR AS online
FROM streamed_traffic
WHERE location IS NOT NULL
GROUP BY location
