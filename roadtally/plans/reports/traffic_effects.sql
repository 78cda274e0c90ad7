WITH used AS (
    SELECT DISTINCT * FROM sensor_readings WHERE "timestamp" IS NOT NULL AND location IS NOT NULL AND value BETWEEN 0 AND 998
),
flows AS (
    SELECT location, "timestamp" AS seen_at, avg(value) AS flow FROM used WHERE sensor_type = 'traffic' GROUP BY ALL
),
paired AS (
    SELECT used.location, sensor_type, value, CASE WHEN seen_at >= "timestamp" - INTERVAL 5 MINUTE THEN flow END AS flow
    FROM used
    ASOF LEFT JOIN flows ON used.location = flows.location AND "timestamp" >= seen_at
    WHERE sensor_type IN ('speed', 'air_quality', 'noise')
)
SELECT
    location,
    sensor_type,
    count(*) AS readings,
    count(flow) AS pairs,
    CASE WHEN count(DISTINCT flow) > 1 THEN regr_slope(value, flow) END AS slope,
    CASE WHEN count(DISTINCT flow) > 1 THEN regr_intercept(value, flow) END AS intercept,
    CASE WHEN count(DISTINCT flow) > 1 AND count(DISTINCT value) FILTER (flow IS NOT NULL) > 1 THEN corr(value, flow) END AS correlation
FROM paired
GROUP BY location, sensor_type
