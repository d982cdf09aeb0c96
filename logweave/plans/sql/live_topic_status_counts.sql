SELECT status, count(*) AS requests, CAST(sum(content_size) AS BIGINT) AS bytes
FROM {_topic_documents}
GROUP BY status
