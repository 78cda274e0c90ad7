SELECT
    coalesce(kept.start_time, fresh.start_time) AS start_time,
    coalesce(kept.end_time, fresh.end_time) AS end_time,
    coalesce(kept.location, fresh.location) AS location,
    coalesce(kept.avg_traffic_count, fresh.avg_traffic_count) AS avg_traffic_count,
    CASE
        WHEN kept.start_time IS NULL THEN 'inserted'
        WHEN kept.avg_traffic_count IS NULL AND fresh.start_time IS NOT NULL THEN 'updated'
        ELSE 'unchanged'
    END AS "action"
FROM current_hourly AS kept
FULL JOIN (SELECT * FROM archived_hourly WHERE avg_traffic_count IS NOT NULL) AS fresh
    ON kept.start_time = fresh.start_time AND kept.location IS NOT DISTINCT FROM fresh.location
