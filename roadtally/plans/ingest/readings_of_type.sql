SELECT message_id, "timestamp", location, value FROM streamed_traffic
