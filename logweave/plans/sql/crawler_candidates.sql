SELECT host, count(*) FILTER (WHERE string_split(endpoint, '?')[1] = '/robots.txt') AS robots_requests,
       count(*) AS requests, CAST(sum(content_size) AS BIGINT) AS bytes, count(DISTINCT endpoint) AS distinct_endpoints
FROM {clean_logs_with_time}
GROUP BY host
HAVING count(*) FILTER (WHERE string_split(endpoint, '?')[1] = '/robots.txt') > 0
