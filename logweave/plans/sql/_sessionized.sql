-- Clean rows per host in time order, with the start of the session each belongs to.
SELECT *, max(CASE WHEN is_new THEN event_time END) OVER (PARTITION BY host ORDER BY event_time, line_id
                                                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_start
FROM (
  SELECT *, prev_time IS NULL OR event_time - prev_time > INTERVAL 30 MINUTE AS is_new
  FROM (
    SELECT *, lag(event_time) OVER (PARTITION BY host ORDER BY event_time, line_id) AS prev_time,
              lag(endpoint) OVER (PARTITION BY host ORDER BY event_time, line_id) AS prev_endpoint
    FROM {clean_logs_with_time}
  ) a
) b
