SELECT line_id, CAST(NULL AS BLOB) AS key, encode(to_json(value || chr(10))) AS value
FROM access_lines WHERE value IS NOT NULL
