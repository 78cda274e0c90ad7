SELECT location, min("timestamp") AS first_seen, max("timestamp") AS last_seen, value, count(*) AS readings
FROM (
    SELECT
        *,
        row_number() OVER (PARTITION BY location ORDER BY "timestamp", value)
            - row_number() OVER (PARTITION BY location, value ORDER BY "timestamp") AS run
    FROM (SELECT DISTINCT location, "timestamp", value FROM measured_traffic)
)
GROUP BY location, value, run
HAVING count(*) >= 10
