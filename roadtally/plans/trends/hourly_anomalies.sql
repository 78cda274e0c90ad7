SELECT
    this.location,
    this.start_time,
    this.avg_traffic_count,
    avg(past.avg_traffic_count) AS baseline_mean,
    stddev_samp(past.avg_traffic_count) AS baseline_std,
    (this.avg_traffic_count - baseline_mean) / baseline_std AS z_score
FROM (SELECT *, unnest(range(1, 8)) AS days_back FROM hourly_means) AS this
JOIN hourly_means AS past ON past.location = this.location AND past.utc_time = this.utc_time - to_hours(24 * days_back)
GROUP BY this.location, this.start_time, this.avg_traffic_count
HAVING count(*) >= 4 AND min(past.avg_traffic_count) < max(past.avg_traffic_count) AND abs(z_score) > 4
