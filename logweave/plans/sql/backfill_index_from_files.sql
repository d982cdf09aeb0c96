SELECT CAST(line_id AS VARCHAR) AS doc_id, host, "timestamp", method, endpoint, protocol, status, content_size
FROM {clean_logs_with_time}
