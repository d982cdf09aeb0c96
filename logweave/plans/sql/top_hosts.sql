SELECT host, count(*) AS requests, CAST(sum(content_size) AS BIGINT) AS bytes,
       CAST(row_number() OVER (ORDER BY count(*) DESC, host) AS INTEGER) AS rank
FROM {clean_logs_with_time}
GROUP BY host
QUALIFY rank <= 10
