SELECT log_date, CAST(row_number() OVER (PARTITION BY log_date ORDER BY count(*) DESC, endpoint) AS INTEGER) AS rank,
       endpoint, count(*) AS requests
FROM {clean_logs_with_time}
GROUP BY log_date, endpoint
QUALIFY rank <= 5
