SELECT line_id, host, "timestamp", method, endpoint, protocol, status, content_size
FROM {_parsed_lines}
WHERE host IS NULL OR "timestamp" IS NULL OR method IS NULL OR endpoint IS NULL
   OR protocol IS NULL OR status IS NULL OR content_size IS NULL
