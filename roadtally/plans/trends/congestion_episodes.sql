SELECT
    location,
    min(start_time) AS episode_start,
    max(start_time) + INTERVAL 5 MINUTE AS episode_end,
    count(*) AS windows,
    max(avg_traffic_count) AS peak_avg,
    avg(avg_traffic_count) AS mean_avg
FROM (
    SELECT *, start_time - to_minutes(5 * row_number() OVER (PARTITION BY location ORDER BY start_time)) AS episode
    FROM current_five_minute
    WHERE location IS NOT NULL AND avg_traffic_count >= 80 AND start_time = time_bucket(INTERVAL 5 MINUTE, start_time)
)
GROUP BY location, episode
HAVING count(*) >= 3
