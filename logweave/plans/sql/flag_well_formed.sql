SELECT line_id,
       regexp_matches(regexp_replace(value, '(\r\n|\r|\n)$', ''),
         '^[^ \t\n\x0B\f\r]+\.[^ \t\n\x0B\f\r]+[^ \t\n\x0B\f\r]+[ \t\n\x0B\f\r]-[ \t\n\x0B\f\r]-[ \t\n\x0B\f\r]\[[0-9]{2}/[A-Za-z0-9_]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} -[0-9]{4}\][ \t\n\x0B\f\r]"[^ \t\n\x0B\f\r]+[ \t\n\x0B\f\r][^ \t\n\x0B\f\r]+[ \t\n\x0B\f\r]*[^ \t\n\x0B\f\r]*"[ \t\n\x0B\f\r][0-9]{3}[ \t\n\x0B\f\r][0-9]+$') AS well_formed
FROM access_lines
