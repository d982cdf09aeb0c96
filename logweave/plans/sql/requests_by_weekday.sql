SELECT CAST(isodow(log_date) AS INTEGER) AS weekday, count(*) AS requests, CAST(sum(content_size) AS BIGINT) AS bytes,
       count(DISTINCT log_date) AS days
FROM {clean_logs_with_time}
GROUP BY 1
