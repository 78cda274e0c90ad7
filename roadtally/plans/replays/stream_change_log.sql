WITH accepted AS (
    SELECT batch_hour, time_bucket(INTERVAL 5 MINUTE, "timestamp") AS start_time, location, value
    FROM streamed_traffic
    JOIN hourly_frontiers ON batch_hour = time_bucket(INTERVAL 1 HOUR, arrived_at)
    WHERE frontier IS NULL OR start_time + INTERVAL 5 MINUTE > frontier - INTERVAL 10 MINUTE
)
SELECT DISTINCT
    batch_hour,
    start_time,
    start_time + INTERVAL 5 MINUTE AS end_time,
    location,
    avg(value) OVER so_far AS avg_traffic_count,
    max(value) OVER so_far AS max_traffic_count,
    min(value) OVER so_far AS min_traffic_count,
    count(value) OVER so_far AS data_points
FROM accepted
WINDOW so_far AS (PARTITION BY start_time, location ORDER BY batch_hour)
