-- Every access line split into its seven fields (ASCII white space classes
-- spelled out: space, tab, newline, vertical tab, form feed, carriage return).
SELECT line_id, file_name, line_no, value AS raw,
       regexp_extract(l, '^([^ \t\n\x0B\f\r]+\.[^ \t\n\x0B\f\r]+[^ \t\n\x0B\f\r]+)', 1) AS host,
       regexp_extract(l, '\[([0-9]{2}/[A-Za-z0-9_]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} -[0-9]{4})\]', 1) AS "timestamp",
       regexp_extract(l, '"([^ \t\n\x0B\f\r]+)[ \t\n\x0B\f\r]([^ \t\n\x0B\f\r]+)[ \t\n\x0B\f\r]*([^ \t\n\x0B\f\r]*)"', 1) AS method,
       regexp_extract(l, '"([^ \t\n\x0B\f\r]+)[ \t\n\x0B\f\r]([^ \t\n\x0B\f\r]+)[ \t\n\x0B\f\r]*([^ \t\n\x0B\f\r]*)"', 2) AS endpoint,
       regexp_extract(l, '"([^ \t\n\x0B\f\r]+)[ \t\n\x0B\f\r]([^ \t\n\x0B\f\r]+)[ \t\n\x0B\f\r]*([^ \t\n\x0B\f\r]*)"', 3) AS protocol,
       regexp_extract(l, '[ \t\n\x0B\f\r]([0-9]{3})[ \t\n\x0B\f\r]', 1) AS status,
       regexp_extract(l, '([0-9]+)$', 1) AS content_size
FROM (SELECT *, regexp_replace(value, '(\r\n|\r|\n)$', '') AS l FROM access_lines) t
