-- The current 5-minute rows within two hours of that table's newest window.
SELECT *
FROM current_five_minute
WHERE start_time >= (SELECT max(start_time) FROM realtime_traffic_summary) - INTERVAL 2 HOUR
