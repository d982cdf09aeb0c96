SELECT topic, "partition", "offset", host, ts_text AS "timestamp", method, endpoint, protocol, status, content_size FROM {_message_checks}
