SELECT log_date, count(DISTINCT host) AS hosts, count(*) AS requests
FROM {clean_logs_with_time}
GROUP BY log_date
