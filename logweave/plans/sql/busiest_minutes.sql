SELECT date_trunc('minute', event_time) AS minute_start, count(*) AS requests, CAST(sum(content_size) AS BIGINT) AS bytes,
       CAST(row_number() OVER (ORDER BY count(*) DESC, date_trunc('minute', event_time)) AS INTEGER) AS rank
FROM {clean_logs_with_time}
GROUP BY 1
QUALIFY rank <= 10
