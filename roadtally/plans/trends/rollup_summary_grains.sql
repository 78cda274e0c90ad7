SELECT
    grain_minutes,
    time_bucket(to_minutes(grain_minutes), start_time) AS period_start,
    location,
    sum(avg_traffic_count * data_points) FILTER (data_points > 0)
        / sum(data_points) FILTER (data_points > 0 AND avg_traffic_count IS NOT NULL) AS avg_traffic_count,
    max(max_traffic_count) AS max_traffic_count,
    min(min_traffic_count) AS min_traffic_count,
    sum(data_points)::BIGINT AS data_points,
    count(*) AS windows
FROM (SELECT *, unnest([15, 60, 1440]) AS grain_minutes FROM current_five_minute)
GROUP BY grain_minutes, period_start, location
