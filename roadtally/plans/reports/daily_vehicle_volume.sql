WITH spans AS (
    SELECT
        location,
        utc_time AS begins,
        least(lead(utc_time) OVER (PARTITION BY location ORDER BY utc_time), utc_time + INTERVAL 5 MINUTE) AS ends,
        avg(DISTINCT value) AS rate
    FROM measured_traffic
    WHERE value >= 0
    GROUP BY location, utc_time
),
shares AS (
    SELECT
        *,
        (epoch_us(least(ends, "day" + INTERVAL 1 DAY)) - epoch_us(greatest(begins, "day"::TIMESTAMP))) / 6e7 AS held
    FROM (SELECT *, unnest([begins::DATE, begins::DATE + 1]) AS "day" FROM spans)
)
SELECT location, "day", sum(held) AS covered_minutes, sum(rate * held) AS vehicles
FROM shares
WHERE held > 0
GROUP BY ALL
