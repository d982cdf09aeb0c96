-- Lenient cleaning: any leading token as host, either offset sign,
-- '-' for a two-token request, 0 for a dash size.
WITH p AS (
  SELECT line_id, value,
         regexp_replace(value, '(\r\n|\r|\n)$', '') AS l
  FROM access_lines
), f AS (
  SELECT line_id, l,
         regexp_extract(l, '^([^ \t\n\x0B\f\r]+)', 1) AS host,
         regexp_extract(l, '\[([0-9]{2}/[A-Za-z0-9_]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4})\]', 1) AS ts,
         regexp_extract(l, '"([^ \t\n\x0B\f\r]+)[ \t\n\x0B\f\r]([^ \t\n\x0B\f\r]+)[ \t\n\x0B\f\r]*([^ \t\n\x0B\f\r]*)"', 1) AS method,
         regexp_extract(l, '"([^ \t\n\x0B\f\r]+)[ \t\n\x0B\f\r]([^ \t\n\x0B\f\r]+)[ \t\n\x0B\f\r]*([^ \t\n\x0B\f\r]*)"', 2) AS endpoint,
         regexp_extract(l, '"([^ \t\n\x0B\f\r]+)[ \t\n\x0B\f\r]([^ \t\n\x0B\f\r]+)[ \t\n\x0B\f\r]*([^ \t\n\x0B\f\r]*)"', 3) AS protocol0,
         regexp_extract(l, '[ \t\n\x0B\f\r]([0-9]{3})[ \t\n\x0B\f\r]', 1) AS status,
         regexp_extract(l, '([0-9]+)$', 1) AS size0
  FROM p
), g AS (
  SELECT *,
         CASE WHEN protocol0 = '' AND method <> '' THEN '-' ELSE protocol0 END AS protocol,
         CASE WHEN size0 = '' AND regexp_matches(l, '(^|[ \t\n\x0B\f\r])-[ \t\n\x0B\f\r]*$') THEN '0' ELSE size0 END AS size1,
         try_cast(substr(ts, 8, 4) AS INTEGER) AS yy,
         CASE lower(substr(ts, 4, 3))
           WHEN 'jan' THEN 1 WHEN 'feb' THEN 2 WHEN 'mar' THEN 3 WHEN 'apr' THEN 4
           WHEN 'may' THEN 5 WHEN 'jun' THEN 6 WHEN 'jul' THEN 7 WHEN 'aug' THEN 8
           WHEN 'sep' THEN 9 WHEN 'oct' THEN 10 WHEN 'nov' THEN 11 WHEN 'dec' THEN 12 END AS mm,
         try_cast(substr(ts, 13, 2) AS INTEGER) AS hh,
         try_cast(substr(ts, 16, 2) AS INTEGER) AS mi,
         try_cast(substr(ts, 19, 2) AS INTEGER) AS ss
  FROM f
), h AS (
  SELECT *,
         CASE WHEN hh BETWEEN 0 AND 23 AND mi BETWEEN 0 AND 59 AND ss BETWEEN 0 AND 59 AND yy >= 1
              THEN try_cast(lpad(CAST(yy AS VARCHAR), 4, '0') || '-' || lpad(CAST(mm AS VARCHAR), 2, '0') || '-' || substr(ts, 1, 2) AS DATE)
                   + to_seconds(hh * 3600 + mi * 60 + ss) END AS local_ts,
         try_cast(size1 AS BIGINT) AS size_value
  FROM g
)
SELECT line_id, host,
       strftime(local_ts, '%Y-%m-%dT%H:%M:%S') || CASE WHEN substr(ts, 23, 4) = '0000' THEN '+' ELSE substr(ts, 22, 1) END || substr(ts, 23, 4) AS "timestamp",
       method, endpoint, protocol, CAST(status AS INTEGER) AS status, size_value AS content_size
FROM h
WHERE host <> '' AND ts <> '' AND local_ts IS NOT NULL AND method <> '' AND endpoint <> '' AND protocol <> ''
  AND status <> '' AND size1 <> '' AND size_value IS NOT NULL
