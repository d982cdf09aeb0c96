SELECT line_id, host, "timestamp", method, endpoint, protocol, status, content_size, raw
FROM {_parsed_lines}
ORDER BY line_id
LIMIT 10
