WITH clocks AS (
    SELECT
        location,
        count(*) AS readings,
        max(lead_us) AS max_lead_us,
        count(*) FILTER (lead_us > epoch_us(INTERVAL 1 MINUTE)) AS early,
        count(*) FILTER (-lead_us > epoch_us(INTERVAL 365 DAY)) AS ancient,
        bool_and(epoch_us("timestamp") % 1000000 = 0) AS never_a_fraction
    FROM (SELECT *, epoch_us("timestamp") - epoch_us(arrived_at) AS lead_us FROM streamed_traffic)
    WHERE location IS NOT NULL
    GROUP BY location
)
SELECT location, 'runs_fast' AS fault, early AS affected, readings, max_lead_us FROM clocks WHERE early > 0
UNION ALL
SELECT location, 'falls_back', ancient, readings, max_lead_us FROM clocks WHERE ancient > 0
UNION ALL
SELECT location, 'whole_seconds', readings, readings, max_lead_us FROM clocks WHERE never_a_fraction AND readings >= 10
