WITH whole_days AS (
    SELECT
        location,
        utc_time::DATE AS "day",
        count(*) AS data_points,
        avg(value) AS avg_traffic_count,
        max(value) AS max_traffic_count,
        list(value ORDER BY value)[(count(*) + 1) // 2] AS p50,
        list(value ORDER BY value)[(count(*) * 19 + 19) // 20] AS p95
    FROM measured_traffic
    GROUP BY location, "day"
),
peaks AS (
    SELECT location, utc_time::DATE AS "day", hour(utc_time)::INTEGER AS peak_hour, avg(value) AS peak_hour_avg
    FROM measured_traffic
    GROUP BY location, "day", peak_hour
    QUALIFY row_number() OVER (PARTITION BY location, "day" ORDER BY peak_hour_avg DESC, peak_hour) = 1
)
SELECT * FROM whole_days JOIN peaks USING (location, "day")
