WITH cells AS (
    SELECT location, strftime(start_time AT TIME ZONE 'UTC', '%H:%M') AS slot, avg(avg_traffic_count) AS intensity
    FROM recent_five_minute
    WHERE location IS NOT NULL AND avg_traffic_count IS NOT NULL
    GROUP BY ALL
),
grid AS (
    SELECT location, unnest((SELECT list(DISTINCT slot) FROM cells)) AS slot FROM (SELECT DISTINCT location FROM cells)
)
SELECT
    location,
    slot,
    (dense_rank() OVER (ORDER BY slot))::INTEGER AS slot_position,
    coalesce(intensity, 0) AS intensity
FROM grid
LEFT JOIN cells USING (location, slot)
