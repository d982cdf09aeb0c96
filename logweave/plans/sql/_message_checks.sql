-- Decoded messages with the seven fields of their line and the failing fields.
SELECT m.*, f.host, f."timestamp" AS ts_text, f.method, f.endpoint, f.protocol, f.status, f.content_size,
       CASE WHEN f.line IS NULL THEN NULL
            ELSE (coalesce(f.host, '') = '' OR coalesce(f."timestamp", '') = '' OR f.local_ts IS NULL OR coalesce(f.method, '') = ''
                  OR coalesce(f.endpoint, '') = '' OR coalesce(f.protocol, '') = '' OR coalesce(f.status, '') = ''
                  OR coalesce(f.content_size, '') = '' OR f.size_value IS NULL) END AS failed,
       f.local_ts, f.size_value, f.off_sign, f.off_txt
FROM {_decoded_messages} m
LEFT JOIN (
  SELECT *,
         CASE WHEN hh BETWEEN 0 AND 23 AND mi BETWEEN 0 AND 59 AND ss BETWEEN 0 AND 59 AND yy >= 1
              THEN try_cast(lpad(CAST(yy AS VARCHAR), 4, '0') || '-' || lpad(CAST(mm AS VARCHAR), 2, '0') || '-' || substr("timestamp", 1, 2) AS DATE)
                   + to_seconds(hh * 3600 + mi * 60 + ss) END AS local_ts,
         try_cast(content_size AS BIGINT) AS size_value
  FROM (
    SELECT *,
           try_cast(substr("timestamp", 8, 4) AS INTEGER) AS yy,
           CASE lower(substr("timestamp", 4, 3))
             WHEN 'jan' THEN 1 WHEN 'feb' THEN 2 WHEN 'mar' THEN 3 WHEN 'apr' THEN 4
             WHEN 'may' THEN 5 WHEN 'jun' THEN 6 WHEN 'jul' THEN 7 WHEN 'aug' THEN 8
             WHEN 'sep' THEN 9 WHEN 'oct' THEN 10 WHEN 'nov' THEN 11 WHEN 'dec' THEN 12 END AS mm,
           try_cast(substr("timestamp", 13, 2) AS INTEGER) AS hh,
           try_cast(substr("timestamp", 16, 2) AS INTEGER) AS mi,
           try_cast(substr("timestamp", 19, 2) AS INTEGER) AS ss,
           substr("timestamp", 22, 1) AS off_sign, substr("timestamp", 23, 4) AS off_txt
    FROM (
      SELECT topic AS t_, "partition" AS p_, "offset" AS o_, line,
             regexp_extract(l, '^([^ \t\n\x0B\f\r]+\.[^ \t\n\x0B\f\r]+[^ \t\n\x0B\f\r]+)', 1) AS host,
             regexp_extract(l, '\[([0-9]{2}/[A-Za-z0-9_]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} -[0-9]{4})\]', 1) AS "timestamp",
             regexp_extract(l, '"([^ \t\n\x0B\f\r]+)[ \t\n\x0B\f\r]([^ \t\n\x0B\f\r]+)[ \t\n\x0B\f\r]*([^ \t\n\x0B\f\r]*)"', 1) AS method,
             regexp_extract(l, '"([^ \t\n\x0B\f\r]+)[ \t\n\x0B\f\r]([^ \t\n\x0B\f\r]+)[ \t\n\x0B\f\r]*([^ \t\n\x0B\f\r]*)"', 2) AS endpoint,
             regexp_extract(l, '"([^ \t\n\x0B\f\r]+)[ \t\n\x0B\f\r]([^ \t\n\x0B\f\r]+)[ \t\n\x0B\f\r]*([^ \t\n\x0B\f\r]*)"', 3) AS protocol,
             regexp_extract(l, '[ \t\n\x0B\f\r]([0-9]{3})[ \t\n\x0B\f\r]', 1) AS status,
             regexp_extract(l, '([0-9]+)$', 1) AS content_size
      FROM (SELECT topic, "partition", "offset", line, line AS l FROM {_decoded_messages}) x
    ) y
  ) z
) f ON f.t_ = m.topic AND f.p_ = m."partition" AND f.o_ = m."offset"
