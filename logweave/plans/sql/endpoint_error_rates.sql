SELECT endpoint, count(*) AS requests, count(*) FILTER (WHERE status >= 400) AS errors,
       (count(*) FILTER (WHERE status >= 400)) / count(*)::DOUBLE AS error_rate
FROM {clean_logs_with_time}
GROUP BY endpoint
HAVING count(*) >= 20
