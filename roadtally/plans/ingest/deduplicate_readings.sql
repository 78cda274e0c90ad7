SELECT
    "timestamp",
    location,
    sensor_type,
    value,
    count(*) AS copies,
    count(value) OVER (PARTITION BY "timestamp", location, sensor_type) > 1 AS conflicting
FROM sensor_readings
WHERE "timestamp" IS NOT NULL
GROUP BY "timestamp", location, sensor_type, value
