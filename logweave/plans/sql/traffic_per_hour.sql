SELECT date_trunc('hour', event_time) AS window_start, date_trunc('hour', event_time) + INTERVAL 1 HOUR AS window_end,
       count(*) AS requests, CAST(sum(content_size) AS BIGINT) AS bytes
FROM {clean_logs_with_time}
GROUP BY 1, 2
