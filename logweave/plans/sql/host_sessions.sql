SELECT host, session_start, max(event_time) AS session_end, count(*) AS requests,
       CAST(sum(content_size) AS BIGINT) AS bytes, count(DISTINCT endpoint) AS endpoints
FROM {_sessionized}
GROUP BY host, session_start
