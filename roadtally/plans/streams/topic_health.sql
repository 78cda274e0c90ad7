SELECT
    topic_partition,
    time_bucket(INTERVAL 5 MINUTE, arrived_at) AS start_time,
    count(*) AS messages,
    sum(body_bytes)::BIGINT AS body_bytes,
    count("timestamp") FILTER (sensor_type = 'traffic') AS readings,
    count(*) FILTER (sensor_type = 'traffic' AND arrived_at > "timestamp" + INTERVAL 10 MINUTE) AS delayed,
    count(*) FILTER (sensor_type = 'traffic' AND "timestamp" > arrived_at) AS ahead
FROM decoded_messages
GROUP BY ALL
