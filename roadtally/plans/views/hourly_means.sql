-- The current hours that have a location and a mean, with their UTC wall time.
SELECT location, start_time, start_time AT TIME ZONE 'UTC' AS utc_time, avg_traffic_count
FROM current_hourly
WHERE location IS NOT NULL AND avg_traffic_count IS NOT NULL
