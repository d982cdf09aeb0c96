SELECT nullif(regexp_extract(regexp_replace(raw, '(\r\n|\r|\n)$', ''),
         '\[[0-9]{2}/[A-Za-z0-9_]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} ([+-][0-9]{4})\]', 1), '') AS utc_offset,
       count(*) AS lines, count(*) FILTER (WHERE len(reasons) = 0) AS clean
FROM {_checked_lines}
GROUP BY 1
