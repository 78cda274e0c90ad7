WITH marked AS (
    SELECT
        *,
        "timestamp" > lag("timestamp") OVER (PARTITION BY location ORDER BY "timestamp") + INTERVAL 10 MINUTE AS breaks
    FROM streamed_traffic
    WHERE location IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (breaks) OVER (PARTITION BY location ORDER BY "timestamp") AS stretch FROM marked
)
SELECT
    location,
    min("timestamp") AS first_seen,
    max("timestamp") AS last_seen,
    count(*) AS readings,
    avg(value) AS avg_traffic_count
FROM numbered
GROUP BY location, stretch
