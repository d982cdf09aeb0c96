SELECT line_id, host, "timestamp", method, endpoint, protocol, status, content_size
FROM {_parsed_lines}
WHERE host IS NOT NULL AND "timestamp" IS NOT NULL AND method IS NOT NULL AND endpoint IS NOT NULL
  AND protocol IS NOT NULL AND status IS NOT NULL AND content_size IS NOT NULL
