-- The newest window start in either summary table.
SELECT greatest(
    (SELECT max(start_time) FROM realtime_traffic_summary),
    (SELECT max(start_time) FROM hourly_traffic_summary)
) AS as_of
