WITH docs AS (
  SELECT d.doc_id, any_value(d.event_time) AS event_time, min(c.committed_at) AS indexed_at
  FROM {_topic_documents} d
  LEFT JOIN offset_commits c ON c.topic = d.topic AND c."partition" = d."partition" AND d."offset" >= c.start_offset AND d."offset" < c.end_offset
  GROUP BY d.doc_id),
delays AS (
  SELECT date_trunc('hour', event_time) AS window_start, (epoch_us(indexed_at) - epoch_us(event_time)) / 1e6 AS delay FROM docs)
SELECT window_start, count(*) AS documents, count(*) - count(delay) AS pending,
       quantile_disc(delay, 0.5) AS median_delay_seconds, max(delay) AS max_delay_seconds
FROM delays
GROUP BY window_start
