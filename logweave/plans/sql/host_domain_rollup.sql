SELECT CASE WHEN regexp_matches(host, '^[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}$') THEN 'ip'
            ELSE translate(string_split(host, '.')[-1], 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') END AS domain,
       count(*) AS requests, count(DISTINCT host) AS hosts, CAST(sum(content_size) AS BIGINT) AS bytes
FROM {clean_logs_with_time}
GROUP BY 1
