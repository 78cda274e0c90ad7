-- The archived readings that reach a window, with their UTC wall time.
SELECT "timestamp", "timestamp" AT TIME ZONE 'UTC' AS utc_time, location, value
FROM sensor_readings
WHERE sensor_type = 'traffic' AND "timestamp" IS NOT NULL
