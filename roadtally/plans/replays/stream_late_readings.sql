WITH judged AS (
    SELECT
        *,
        unnest(['five_minute', 'hourly']) AS grain,
        unnest([INTERVAL 5 MINUTE, INTERVAL 1 HOUR]) AS width,
        unnest([INTERVAL 10 MINUTE, INTERVAL 1 HOUR]) AS lateness
    FROM streamed_traffic
    JOIN hourly_frontiers ON batch_hour = time_bucket(INTERVAL 1 HOUR, arrived_at)
)
SELECT message_id, grain, time_bucket(width, "timestamp") + width AS end_time, "timestamp", location, value
FROM judged
WHERE end_time <= frontier - lateness
