WITH s AS (
  SELECT topic, "partition", min("offset") AS s FROM topic_messages
  WHERE "timestamp" >= TIMESTAMP '2024-03-15 00:00:00' GROUP BY topic, "partition")
SELECT d.doc_id, d."partition", d."offset", d.host, d."timestamp", d.method, d.endpoint, d.protocol, d.status, d.content_size
FROM {_topic_documents} d JOIN s ON s.topic = d.topic AND s."partition" = d."partition"
WHERE d."offset" >= s.s
