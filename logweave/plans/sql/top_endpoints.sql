SELECT endpoint, count(*) AS requests, CAST(sum(content_size) AS BIGINT) AS bytes,
       CAST(row_number() OVER (ORDER BY count(*) DESC, endpoint) AS INTEGER) AS rank
FROM {clean_logs_with_time}
GROUP BY endpoint
QUALIFY rank <= 10
