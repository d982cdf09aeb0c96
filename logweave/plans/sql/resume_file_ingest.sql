SELECT c.line_id, host, "timestamp", method, endpoint, protocol, status, content_size, a.file_name, a.line_no
FROM {clean_logs_with_time} c JOIN access_lines a USING (line_id)
WHERE a.file_name NOT IN (SELECT file_name FROM file_log)
