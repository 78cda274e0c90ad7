WITH frontiers AS (
    SELECT
        time_bucket(INTERVAL 1 MINUTE, arrived_at) AS arrival_minute,
        max(max("timestamp")) OVER (
            ORDER BY arrival_minute ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS frontier
    FROM streamed_traffic
    GROUP BY arrival_minute
),
windowed AS (
    SELECT *, time_bucket(to_minutes(window_minutes), "timestamp") + to_minutes(window_minutes) AS end_time
    FROM (SELECT *, unnest([5, 60]) AS window_minutes FROM streamed_traffic)
    JOIN frontiers ON arrival_minute = time_bucket(INTERVAL 1 MINUTE, arrived_at)
),
policies AS (
    SELECT window_minutes, unnest([1, 10, 30, 60, 360]) AS lateness_minutes
    FROM (SELECT unnest([5, 60]) AS window_minutes)
)
SELECT
    policies.window_minutes,
    lateness_minutes,
    (SELECT count(*) FROM streamed_traffic) AS readings,
    count(end_time) AS lost_readings,
    count(DISTINCT (end_time, location)) FILTER (end_time IS NOT NULL) AS damaged_windows
FROM policies
LEFT JOIN windowed
    ON windowed.window_minutes = policies.window_minutes AND end_time <= frontier - to_minutes(lateness_minutes)
GROUP BY policies.window_minutes, lateness_minutes
