SELECT topic || '/' || CAST("partition" AS VARCHAR) || '/' || CAST("offset" AS VARCHAR) AS doc_id, "partition", "offset",
       host, strftime(local_ts, '%Y-%m-%dT%H:%M:%S') || CASE WHEN off_txt = '0000' THEN '+' ELSE off_sign END || off_txt AS "timestamp",
       method, endpoint, protocol, CAST(status AS INTEGER) AS status, size_value AS content_size, topic, "timestamp" AS msg_time,
       local_ts - (CASE WHEN off_sign = '-' THEN -1 ELSE 1 END)
                  * to_seconds(CAST(substr(off_txt, 1, 2) AS INTEGER) * 3600 + CAST(substr(off_txt, 3, 2) AS INTEGER) * 60) AS event_time
FROM {_message_checks}
WHERE line IS NOT NULL AND NOT failed
