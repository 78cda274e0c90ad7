WITH kept AS (
    SELECT
        location,
        start_time,
        avg_traffic_count,
        lead(avg_traffic_count) OVER line - avg_traffic_count AS rise,
        (epoch_us(lead(start_time) OVER line) - epoch_us(start_time)) // 60000000 AS gap_minutes
    FROM current_five_minute
    WHERE location IS NOT NULL
        AND avg_traffic_count IS NOT NULL
        AND start_time = time_bucket(INTERVAL 5 MINUTE, start_time)
    WINDOW line AS (PARTITION BY location ORDER BY start_time)
)
SELECT location, start_time, avg_traffic_count, false AS filled FROM kept
UNION ALL
SELECT location, start_time + to_minutes(minutes_in), avg_traffic_count + rise * minutes_in / gap_minutes, true
FROM (SELECT *, unnest(range(5, gap_minutes, 5)) AS minutes_in FROM kept WHERE gap_minutes <= 30)
