WITH usual AS (
    SELECT location, hour(utc_time) AS hour_of_day, avg(avg_traffic_count) AS baseline FROM hourly_means GROUP BY ALL
)
SELECT start_time, live.location, avg_traffic_count, data_points, baseline, avg_traffic_count / baseline AS ratio
FROM streamed_five_minute AS live
JOIN usual ON usual.location = live.location AND hour_of_day = hour(start_time AT TIME ZONE 'UTC')
WHERE data_points >= 3 AND baseline > 0 AND ratio > 1.5
