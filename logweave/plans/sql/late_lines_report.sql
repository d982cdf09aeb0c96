WITH c AS (
  SELECT c.line_id, a.file_name, a.line_no, c.event_time
  FROM {clean_logs_with_time} c JOIN access_lines a USING (line_id)),
m AS (
  SELECT *, max(event_time) OVER (PARTITION BY file_name ORDER BY line_no, line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM c)
SELECT line_id, file_name, line_no, event_time, CAST(epoch(prior_max) - epoch(event_time) AS BIGINT) AS lag_seconds
FROM m
WHERE epoch(prior_max) - epoch(event_time) > 3600
