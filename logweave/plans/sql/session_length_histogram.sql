SELECT CAST(length(bin(requests)) AS INTEGER) AS bucket, count(*) AS sessions, CAST(sum(requests) AS BIGINT) AS requests,
       avg(epoch(session_end) - epoch(session_start)) AS mean_duration_seconds
FROM {host_sessions}
GROUP BY 1
