WITH derived AS (
    SELECT
        time_bucket(INTERVAL 1 HOUR, start_time) AS hour_start,
        location,
        sum(avg_traffic_count * data_points) / sum(data_points) AS five_minute_avg
    FROM current_five_minute
    WHERE avg_traffic_count IS NOT NULL AND data_points > 0
    GROUP BY ALL
),
stated AS (
    SELECT start_time AS hour_start, location, avg_traffic_count AS hourly_avg
    FROM current_hourly
    WHERE avg_traffic_count IS NOT NULL AND start_time = time_bucket(INTERVAL 1 HOUR, start_time)
),
paired AS (
    SELECT
        coalesce(stated.hour_start, derived.hour_start) AS hour_start,
        coalesce(stated.location, derived.location) AS location,
        hourly_avg,
        five_minute_avg
    FROM stated
    FULL JOIN derived
        ON stated.hour_start = derived.hour_start AND stated.location IS NOT DISTINCT FROM derived.location
)
SELECT
    *,
    CASE
        WHEN hourly_avg IS NULL THEN 'no_hourly'
        WHEN five_minute_avg IS NULL THEN 'no_five_minute'
        WHEN abs(hourly_avg - five_minute_avg) > 0.05 * abs(hourly_avg) THEN 'differs'
        ELSE 'agrees'
    END AS status
FROM paired
WHERE hour_start >= (SELECT min(start_time) FROM realtime_traffic_summary)
    AND hour_start + INTERVAL 1 HOUR <= (SELECT max(start_time) FROM realtime_traffic_summary)
