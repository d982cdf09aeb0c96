SELECT CAST(substr("timestamp", 12, 2) AS INTEGER) AS hour, count(*) AS requests, CAST(sum(content_size) AS BIGINT) AS bytes
FROM {clean_logs_with_time}
GROUP BY 1
