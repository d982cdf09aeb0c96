WITH h AS (SELECT date_trunc('hour', event_time) AS window_start, count(*) AS requests FROM {clean_logs_with_time} GROUP BY 1),
s AS (
  SELECT window_start, requests,
         coalesce(sum(requests) OVER (ORDER BY window_start RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 1 SECOND PRECEDING), 0) / 24.0 AS trailing_mean,
         min(window_start) OVER () AS first_h
  FROM h)
SELECT window_start, requests, trailing_mean
FROM s
WHERE window_start >= first_h + INTERVAL 24 HOUR AND requests > 3 * trailing_mean
