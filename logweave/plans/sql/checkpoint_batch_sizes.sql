WITH b AS (SELECT DISTINCT ON (batch_id, topic, "partition") * FROM offset_commits),
per AS (
  SELECT batch_id, CAST(sum(end_offset - start_offset) AS BIGINT) AS messages, bool_and(committed_at IS NOT NULL) AS committed,
         max(committed_at) AS last_commit, min(planned_at) AS first_plan
  FROM b GROUP BY batch_id),
docs AS (
  SELECT b.batch_id, count(*) AS documents
  FROM {_topic_documents} d JOIN b ON b.topic = d.topic AND b."partition" = d."partition"
   AND d."offset" >= b.start_offset AND d."offset" < b.end_offset
  GROUP BY b.batch_id)
SELECT per.batch_id, per.messages, coalesce(docs.documents, 0) AS documents, per.committed,
       CASE WHEN per.committed THEN (epoch_us(per.last_commit) - epoch_us(per.first_plan)) / 1e6 END AS duration_seconds
FROM per LEFT JOIN docs USING (batch_id)
