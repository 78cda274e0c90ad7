WITH levels AS (
    SELECT location, utc_time::DATE AS shift_day, avg(avg_traffic_count) AS day_level
    FROM hourly_means
    GROUP BY ALL
    HAVING count(*) >= 18
),
splits AS (
    SELECT
        location,
        shift_day,
        count(*) OVER earlier AS days_before,
        count(*) OVER later AS days_after,
        avg(day_level) OVER earlier AS mean_before,
        avg(day_level) OVER later AS mean_after,
        days_before * var_pop(day_level) OVER earlier + days_after * var_pop(day_level) OVER later AS squared_error
    FROM levels
    WINDOW
        earlier AS (PARTITION BY location ORDER BY shift_day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
        later AS (PARTITION BY location ORDER BY shift_day ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
),
best AS (
    SELECT *
    FROM splits
    WHERE days_before >= 3 AND days_after >= 3
    QUALIFY squared_error <= min(squared_error) OVER (PARTITION BY location) + 1e-6
)
SELECT location, (days_before + days_after)::INTEGER AS "days", shift_day, mean_before, mean_after
FROM best
QUALIFY row_number() OVER (PARTITION BY location ORDER BY shift_day) = 1
