SELECT * FROM streamed_hourly
