-- The messages that reach a window.
SELECT message_id, arrived_at, "timestamp", location, value
FROM decoded_messages
WHERE sensor_type = 'traffic' AND "timestamp" IS NOT NULL
