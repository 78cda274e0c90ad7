SELECT * FROM streamed_five_minute
