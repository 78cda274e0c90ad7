SELECT *
FROM streamed_hourly
WHERE end_time <= (SELECT max("timestamp") FROM streamed_traffic) - INTERVAL 1 HOUR
