SELECT message_id, ("timestamp" AT TIME ZONE 'UTC')::DATE AS reading_date, "timestamp", location, value
FROM streamed_traffic
