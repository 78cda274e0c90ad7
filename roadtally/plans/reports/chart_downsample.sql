SELECT *
FROM (
    SELECT DISTINCT location, "timestamp", value, time_bucket(INTERVAL 6 HOUR, "timestamp") AS bucket_start
    FROM measured_traffic
)
WINDOW bucket AS (PARTITION BY location, bucket_start)
QUALIFY 1 IN (
    row_number() OVER (bucket ORDER BY "timestamp", value),
    row_number() OVER (bucket ORDER BY "timestamp" DESC, value DESC),
    row_number() OVER (bucket ORDER BY value, "timestamp"),
    row_number() OVER (bucket ORDER BY value DESC, "timestamp")
)
