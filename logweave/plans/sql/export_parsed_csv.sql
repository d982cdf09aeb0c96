SELECT host, "timestamp", method, endpoint, protocol, status, content_size, raw
FROM {_parsed_lines}
WHERE host <> '' AND "timestamp" <> '' AND method <> '' AND endpoint <> '' AND protocol <> ''
  AND status <> '' AND content_size <> ''
