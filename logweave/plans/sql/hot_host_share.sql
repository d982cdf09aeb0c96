SELECT host, count(*) AS requests, count(*) / (SELECT count(*) FROM {clean_logs_with_time})::DOUBLE AS share
FROM {clean_logs_with_time}
GROUP BY host
ORDER BY count(*) DESC, host
LIMIT 1
