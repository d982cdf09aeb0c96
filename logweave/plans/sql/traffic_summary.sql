SELECT count(*) AS requests, count(DISTINCT host) AS distinct_hosts,
       count(*) FILTER (WHERE status >= 400) AS errors,
       CAST(sum(content_size) AS BIGINT) AS total_bytes, min(content_size) AS min_bytes, max(content_size) AS max_bytes,
       CAST(sum(content_size) AS DOUBLE) / nullif(count(*), 0) AS mean_bytes
FROM {clean_logs_with_time}
