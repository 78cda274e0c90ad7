WITH seen AS (
    SELECT location, max(start_time) AS last_start FROM realtime_traffic_summary WHERE location IS NOT NULL GROUP BY ALL
)
SELECT
    coalesce(sites.location, seen.location) AS location,
    district,
    sites.location IS NOT NULL AS expected,
    last_start,
    CASE
        WHEN last_start IS NULL THEN 'never_seen'
        WHEN last_start >= (SELECT max(start_time) FROM realtime_traffic_summary) - INTERVAL 2 HOUR THEN 'online'
        ELSE 'offline'
    END AS status
FROM sensor_sites AS sites
FULL JOIN seen ON seen.location = sites.location
