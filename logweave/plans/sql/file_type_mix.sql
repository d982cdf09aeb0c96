SELECT CASE WHEN strpos(seg, '.') > 0
            THEN translate(string_split(seg, '.')[-1], 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            ELSE '' END AS extension,
       count(*) AS requests, CAST(sum(content_size) AS BIGINT) AS bytes
FROM (SELECT string_split(string_split(endpoint, '?')[1], '/')[-1] AS seg, content_size FROM {clean_logs_with_time})
GROUP BY 1
