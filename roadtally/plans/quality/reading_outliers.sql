WITH centred AS (
    SELECT *, median(value::DOUBLE) OVER (PARTITION BY location, hour(utc_time)) AS median FROM measured_traffic
),
spread AS (
    SELECT *, median(abs(value - median)) OVER peers AS mad, count(*) OVER peers AS readings
    FROM centred
    WINDOW peers AS (PARTITION BY location, hour(utc_time))
)
SELECT DISTINCT location, "timestamp", value, median, mad
FROM spread
WHERE readings >= 10 AND abs(value - median) > 6 * greatest(mad, 1)
