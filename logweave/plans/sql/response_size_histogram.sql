SELECT CAST(CASE WHEN content_size = 0 THEN 0 ELSE length(bin(content_size)) END AS INTEGER) AS bucket,
       count(*) AS requests, CAST(sum(content_size) AS BIGINT) AS bytes
FROM {clean_logs_with_time}
GROUP BY 1
