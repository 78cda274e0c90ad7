SELECT * FROM archived_five_minute
