SELECT endpoint, count(*) AS requests, CAST(sum(content_size) AS BIGINT) AS total_bytes, min(content_size) AS min_bytes,
       max(content_size) AS max_bytes, CAST(sum(content_size) AS DOUBLE) / count(*) AS mean_bytes
FROM {clean_logs_with_time}
GROUP BY endpoint
