WITH ranked AS (
    SELECT
        *,
        (row_number() OVER (PARTITION BY start_time ORDER BY avg_traffic_count DESC, location))::INTEGER AS traffic_rank
    FROM hourly_means
)
SELECT this.start_time, this.traffic_rank, this.location, this.avg_traffic_count, earlier.traffic_rank AS previous_rank
FROM ranked AS this
LEFT JOIN ranked AS earlier
    ON earlier.location = this.location AND earlier.start_time = this.start_time - INTERVAL 1 HOUR
WHERE this.traffic_rank <= 10
