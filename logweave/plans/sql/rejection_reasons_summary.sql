SELECT reason, count(*) AS lines, count(*) / (SELECT count(*) FROM access_lines)::DOUBLE AS share
FROM (SELECT unnest(reasons) AS reason FROM {_checked_lines})
GROUP BY reason
