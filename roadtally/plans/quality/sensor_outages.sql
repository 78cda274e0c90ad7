WITH signs AS (SELECT DISTINCT location, "timestamp" AS last_seen FROM archived_traffic WHERE location IS NOT NULL),
silences AS (
    SELECT
        *,
        lead(last_seen) OVER (PARTITION BY location ORDER BY last_seen) AS next_seen,
        epoch_us(coalesce(next_seen, max(last_seen) OVER ())) - epoch_us(last_seen) AS silent_micros
    FROM signs
)
SELECT location, last_seen, next_seen, silent_micros // 1000000 AS silent_seconds
FROM silences
WHERE silent_micros > epoch_us(INTERVAL 2 HOUR)
