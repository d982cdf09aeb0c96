SELECT host, CAST(sum(content_size) AS BIGINT) AS bytes, count(*) AS requests,
       CAST(row_number() OVER (ORDER BY sum(content_size) DESC, host) AS INTEGER) AS rank
FROM {clean_logs_with_time}
GROUP BY host
QUALIFY rank <= 10
