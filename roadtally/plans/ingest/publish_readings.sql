SELECT json_object(
    'timestamp', replace(strftime("timestamp" AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%f'), '.000000', ''),
    'location', location,
    'sensor_type', sensor_type,
    'value', value
)::VARCHAR AS message
FROM sensor_readings
