SELECT log_date, count(*) AS requests, CAST(sum(content_size) AS BIGINT) AS bytes, count(*) FILTER (WHERE status >= 400) AS errors
FROM {clean_logs_with_time}
GROUP BY log_date
