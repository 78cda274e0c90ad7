SELECT
    start_time,
    location,
    batch_id,
    data_points,
    avg_traffic_count,
    lag(batch_id) OVER in_order AS previous_batch_id,
    lag(data_points) OVER in_order AS previous_data_points,
    lag(avg_traffic_count) OVER in_order AS previous_avg
FROM (SELECT DISTINCT * FROM realtime_traffic_summary)
WINDOW in_order AS (PARTITION BY start_time, location ORDER BY batch_id)
QUALIFY data_points < previous_data_points
