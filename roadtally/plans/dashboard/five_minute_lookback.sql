SELECT *, row_number() OVER (ORDER BY start_time DESC, location NULLS LAST) AS row_position
FROM recent_five_minute
ORDER BY row_position
