SELECT file_name, count(*) AS lines, count(*) FILTER (WHERE len(reasons) = 0) AS clean, min(line_id) AS first_line_id
FROM {_checked_lines}
WHERE file_name NOT IN (SELECT file_name FROM file_log)
GROUP BY file_name
