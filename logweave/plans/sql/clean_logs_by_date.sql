SELECT * FROM {clean_logs_with_time}
