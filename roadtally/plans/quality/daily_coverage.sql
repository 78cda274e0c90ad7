WITH calendar AS (
    SELECT utc_time::DATE AS "day", count(DISTINCT hour(utc_time))::INTEGER AS expected_hours
    FROM (SELECT start_time AT TIME ZONE 'UTC' AS utc_time FROM current_hourly)
    GROUP BY ALL
),
reported AS (
    SELECT location, utc_time::DATE AS "day", count(DISTINCT hour(utc_time))::INTEGER AS seen
    FROM hourly_means
    GROUP BY ALL
)
SELECT location, "day", expected_hours, coalesce(seen, 0) AS reported_hours, reported_hours / expected_hours AS coverage
FROM (SELECT location, unnest((SELECT list("day") FROM calendar)) AS "day" FROM sensor_sites)
JOIN calendar USING ("day")
LEFT JOIN reported USING (location, "day")
