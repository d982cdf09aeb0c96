WITH visits AS (
  SELECT host, session_start, first(endpoint ORDER BY event_time, line_id) AS entered, last(endpoint ORDER BY event_time, line_id) AS left_from,
         count(*) AS requests
  FROM {_sessionized}
  GROUP BY 1, 2),
edges AS (
  SELECT entered AS endpoint, 1 AS entry, 0 AS leave, CAST(requests = 1 AS INTEGER) AS bounce FROM visits
  UNION ALL
  SELECT left_from, 0, 1, 0 FROM visits)
SELECT endpoint, CAST(sum(entry) AS BIGINT) AS entries, CAST(sum(leave) AS BIGINT) AS exits, CAST(sum(bounce) AS BIGINT) AS bounces
FROM edges
GROUP BY endpoint
