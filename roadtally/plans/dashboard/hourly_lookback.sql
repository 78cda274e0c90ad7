SELECT *, row_number() OVER (ORDER BY start_time DESC, location NULLS LAST) AS row_position
FROM current_hourly
WHERE start_time >= (SELECT max(start_time) FROM hourly_traffic_summary) - INTERVAL 24 HOUR
ORDER BY row_position
