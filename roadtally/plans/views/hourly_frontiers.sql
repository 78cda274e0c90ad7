-- With one micro-batch per hour of arrival: the newest reading of all batches before the previous one.
SELECT
    time_bucket(INTERVAL 1 HOUR, arrived_at) AS batch_hour,
    max(max("timestamp") FILTER (sensor_type = 'traffic'))
        OVER (ORDER BY batch_hour ROWS BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING) AS frontier
FROM decoded_messages
GROUP BY batch_hour
