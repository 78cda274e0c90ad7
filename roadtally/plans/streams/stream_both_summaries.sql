SELECT 'five_minute' AS grain, * FROM streamed_five_minute
UNION ALL BY NAME
SELECT 'hourly' AS grain, * FROM streamed_hourly
