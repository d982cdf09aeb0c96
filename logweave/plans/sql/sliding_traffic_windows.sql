SELECT s AS window_start, s + INTERVAL 60 MINUTE AS window_end, count(*) AS requests, CAST(sum(content_size) AS BIGINT) AS bytes
FROM (
  SELECT content_size,
         unnest([time_bucket(INTERVAL 15 MINUTE, event_time) - INTERVAL 45 MINUTE,
                 time_bucket(INTERVAL 15 MINUTE, event_time) - INTERVAL 30 MINUTE,
                 time_bucket(INTERVAL 15 MINUTE, event_time) - INTERVAL 15 MINUTE,
                 time_bucket(INTERVAL 15 MINUTE, event_time)]) AS s
  FROM {clean_logs_with_time}
)
GROUP BY s
