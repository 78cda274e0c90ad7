SELECT
    this.location,
    this.start_time,
    this.avg_traffic_count,
    avg(past.avg_traffic_count) FILTER (past.utc_time > this.utc_time - INTERVAL 24 HOUR) AS moving_avg,
    (count(*) FILTER (past.utc_time > this.utc_time - INTERVAL 24 HOUR))::INTEGER AS moving_hours,
    max(past.avg_traffic_count) FILTER (past.utc_time = this.utc_time - INTERVAL 24 HOUR) AS day_before,
    max(past.avg_traffic_count) FILTER (past.utc_time = this.utc_time - INTERVAL 168 HOUR) AS week_before,
    this.avg_traffic_count / nullif(week_before, 0) AS week_ratio
FROM hourly_means AS this
JOIN hourly_means AS past
    ON past.location = this.location AND past.utc_time BETWEEN this.utc_time - INTERVAL 168 HOUR AND this.utc_time
GROUP BY this.location, this.start_time, this.avg_traffic_count
