SELECT start_time, location, avg_traffic_count, max_traffic_count, data_points
FROM recent_five_minute
ORDER BY start_time DESC, location NULLS LAST
