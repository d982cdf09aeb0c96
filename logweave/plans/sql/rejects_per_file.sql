SELECT file_name, count(*) AS lines, count(*) FILTER (WHERE len(reasons) > 0) AS rejected,
       (count(*) FILTER (WHERE len(reasons) > 0)) / count(*)::DOUBLE AS reject_share
FROM {_checked_lines}
GROUP BY file_name
