SELECT message_id, "timestamp", location, sensor_type, value FROM decoded_messages
