SELECT
    message_id,
    arrived_at,
    CASE
        WHEN body_bytes = 0 THEN 'empty'
        WHEN "timestamp" IS NULL AND location IS NULL AND sensor_type IS NULL AND value IS NULL THEN 'unreadable'
        WHEN sensor_type IS DISTINCT FROM 'traffic' THEN 'other_type'
        WHEN "timestamp" IS NULL THEN 'no_timestamp'
        WHEN location IS NULL THEN 'no_location'
        WHEN value IS NULL THEN 'no_value'
    END AS fault,
    fault NOT IN ('no_location', 'no_value') AS dropped,
    body_bytes
FROM decoded_messages
WHERE fault IS NOT NULL
