SELECT log_date, count(*) / count(DISTINCT host)::DOUBLE AS avg_requests_per_host
FROM {clean_logs_with_time}
GROUP BY log_date
