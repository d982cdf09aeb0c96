SELECT value, count(*) AS occurrences, count(DISTINCT file_name) AS files, min(line_id) AS first_line_id
FROM access_lines
WHERE value IS NOT NULL
GROUP BY value
HAVING count(*) >= 2
