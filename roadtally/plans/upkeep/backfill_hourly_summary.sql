SELECT * FROM archived_hourly
