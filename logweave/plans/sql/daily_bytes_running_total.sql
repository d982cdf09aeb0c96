SELECT log_date, CAST(sum(content_size) AS BIGINT) AS bytes,
       CAST(sum(sum(content_size)) OVER (ORDER BY log_date) AS BIGINT) AS cumulative_bytes
FROM {clean_logs_with_time}
GROUP BY log_date
