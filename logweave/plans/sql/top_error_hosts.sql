SELECT host, count(*) FILTER (WHERE status >= 400) AS errors, count(*) AS requests,
       CAST(row_number() OVER (ORDER BY count(*) FILTER (WHERE status >= 400) DESC, host) AS INTEGER) AS rank
FROM {clean_logs_with_time}
GROUP BY host
HAVING count(*) FILTER (WHERE status >= 400) > 0
QUALIFY rank <= 10
