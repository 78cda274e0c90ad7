WITH spellings AS (
    SELECT nfc_normalize(lower(trim(location, ' '))) AS spelling, min(location) AS listed
    FROM sensor_sites
    GROUP BY spelling
    HAVING count(*) = 1
),
counted AS (
    SELECT "timestamp", coalesce(listed, location) AS location, value, coalesce(value BETWEEN 0 AND 998, false) AS sound, count(*) AS sent
    FROM archived_traffic
    LEFT JOIN spellings ON spelling = nfc_normalize(lower(trim(location, ' ')))
    WHERE location IS NOT NULL
    GROUP BY ALL
),
runs AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY location, sound ORDER BY "timestamp", value)
            - row_number() OVER (PARTITION BY location, value ORDER BY "timestamp") AS run
    FROM counted
)
SELECT
    time_bucket(INTERVAL 1 HOUR, "timestamp") AS start_time,
    location,
    avg(value) FILTER (sound AND length < 10) AS avg_traffic_count,
    count(*) FILTER (sound AND length < 10) AS data_points,
    sum(CASE WHEN sound THEN 0 ELSE sent END)::BIGINT AS bad_values,
    sum(CASE WHEN sound THEN sent - 1 ELSE 0 END)::BIGINT AS copies,
    count(*) FILTER (sound AND length >= 10) AS frozen
FROM (SELECT *, count(*) OVER (PARTITION BY location, value, run) AS length FROM runs)
GROUP BY start_time, location
