SELECT doc_id, "partition", "offset", host, "timestamp", method, endpoint, protocol, status, content_size FROM {_topic_documents}
