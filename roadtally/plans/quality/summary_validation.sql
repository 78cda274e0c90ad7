WITH logged AS (
    SELECT DISTINCT *, avg_traffic_count AS mean, max_traffic_count AS high, min_traffic_count AS low
    FROM realtime_traffic_summary
),
verdicts AS (
    SELECT start_time, location, batch_id, unnest([
        CASE WHEN location IS NULL OR location = '' THEN 'no_location' END,
        CASE WHEN start_time <> time_bucket(INTERVAL 5 MINUTE, start_time) THEN 'off_grid' END,
        CASE WHEN end_time <> start_time + INTERVAL 5 MINUTE THEN 'wrong_length' END,
        CASE WHEN least(mean, high, low, data_points) < 0 THEN 'negative' END,
        CASE WHEN low > mean OR mean > high OR low > high THEN 'out_of_order' END,
        CASE
            WHEN data_points = 0 AND coalesce(mean, high, low) IS NOT NULL THEN 'count_mismatch'
            WHEN data_points > 0 AND (mean IS NULL OR high IS NULL OR low IS NULL) THEN 'count_mismatch'
        END
    ]) AS "rule"
    FROM logged
)
SELECT * FROM verdicts WHERE "rule" IS NOT NULL
