SELECT date_trunc('day', event_time) AS window_start, date_trunc('day', event_time) + INTERVAL 1 DAY AS window_end,
       count(*) AS requests, CAST(sum(content_size) AS BIGINT) AS bytes, status
FROM {clean_logs_with_time}
GROUP BY 1, 2, status
