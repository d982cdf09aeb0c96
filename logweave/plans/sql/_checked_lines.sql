-- Parsed lines with their converted values and the list of failing fields.
SELECT *,
       list_filter([
         CASE WHEN coalesce(host, '') = '' THEN 'host' END,
         CASE WHEN coalesce("timestamp", '') = '' OR local_ts IS NULL THEN 'timestamp' END,
         CASE WHEN coalesce(method, '') = '' THEN 'method' END,
         CASE WHEN coalesce(endpoint, '') = '' THEN 'endpoint' END,
         CASE WHEN coalesce(protocol, '') = '' THEN 'protocol' END,
         CASE WHEN coalesce(status, '') = '' THEN 'status' END,
         CASE WHEN coalesce(content_size, '') = '' OR size_value IS NULL THEN 'content_size' END
       ], lambda x: x IS NOT NULL) AS reasons
FROM (
  SELECT *,
         CASE WHEN hh BETWEEN 0 AND 23 AND mi BETWEEN 0 AND 59 AND ss BETWEEN 0 AND 59 AND yy >= 1
              THEN try_cast(lpad(CAST(yy AS VARCHAR), 4, '0') || '-' || lpad(CAST(mm AS VARCHAR), 2, '0') || '-' || dd_txt AS DATE)
                   + to_seconds(hh * 3600 + mi * 60 + ss) END AS local_ts,
         try_cast(content_size AS BIGINT) AS size_value
  FROM (
    SELECT *,
           try_cast(substr("timestamp", 8, 4) AS INTEGER) AS yy,
           CASE lower(substr("timestamp", 4, 3))
             WHEN 'jan' THEN 1 WHEN 'feb' THEN 2 WHEN 'mar' THEN 3 WHEN 'apr' THEN 4
             WHEN 'may' THEN 5 WHEN 'jun' THEN 6 WHEN 'jul' THEN 7 WHEN 'aug' THEN 8
             WHEN 'sep' THEN 9 WHEN 'oct' THEN 10 WHEN 'nov' THEN 11 WHEN 'dec' THEN 12 END AS mm,
           substr("timestamp", 1, 2) AS dd_txt,
           try_cast(substr("timestamp", 13, 2) AS INTEGER) AS hh,
           try_cast(substr("timestamp", 16, 2) AS INTEGER) AS mi,
           try_cast(substr("timestamp", 19, 2) AS INTEGER) AS ss,
           substr("timestamp", 22, 1) AS off_sign,
           substr("timestamp", 23, 4) AS off_txt
    FROM {_parsed_lines}
  ) a
) b
