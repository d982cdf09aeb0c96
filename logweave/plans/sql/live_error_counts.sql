SELECT time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start, count(*) AS requests,
       count(*) FILTER (WHERE status >= 500) AS errors,
       (count(*) FILTER (WHERE status >= 500)) >= 20 AND (count(*) FILTER (WHERE status >= 500)) >= 0.2 * count(*) AS alert
FROM {clean_logs_with_time}
GROUP BY 1
