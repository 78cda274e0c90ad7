WITH kept AS (
    SELECT *, CASE WHEN avg_traffic_count IS NOT NULL AND data_points > 0 THEN data_points ELSE 0 END AS weight
    FROM current_five_minute
)
SELECT
    coalesce(kept.start_time, fresh.start_time) AS start_time,
    coalesce(kept.end_time, fresh.end_time) AS end_time,
    coalesce(kept.location, fresh.location) AS location,
    CASE
        WHEN fresh.data_points > 0
            THEN (coalesce(kept.avg_traffic_count * weight, 0) + fresh.avg_traffic_count * fresh.data_points)
                / (coalesce(weight, 0) + fresh.data_points)
        ELSE kept.avg_traffic_count
    END AS avg_traffic_count,
    greatest(kept.max_traffic_count, fresh.max_traffic_count) AS max_traffic_count,
    least(kept.min_traffic_count, fresh.min_traffic_count) AS min_traffic_count,
    coalesce(kept.data_points, 0) + coalesce(fresh.data_points, 0) AS data_points,
    CASE
        WHEN kept.start_time IS NULL THEN 'inserted'
        WHEN fresh.start_time IS NULL THEN 'unchanged'
        ELSE 'updated'
    END AS "action"
FROM kept
FULL JOIN streamed_five_minute AS fresh
    ON kept.start_time = fresh.start_time AND kept.location IS NOT DISTINCT FROM fresh.location
