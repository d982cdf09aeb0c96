WITH c AS (
  SELECT topic, "partition", arg_max(end_offset, batch_id) AS c
  FROM offset_commits WHERE committed_at IS NOT NULL GROUP BY topic, "partition")
SELECT d.doc_id, d."partition", d."offset", d.host, d."timestamp", d.method, d.endpoint, d.protocol, d.status, d.content_size
FROM {_topic_documents} d LEFT JOIN c ON c.topic = d.topic AND c."partition" = d."partition"
WHERE d."offset" >= coalesce(c.c, 0)
