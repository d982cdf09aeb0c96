SELECT file_name, batch_id, d AS file_date, seen_at,
       (epoch(seen_at) - epoch(CAST(d + INTERVAL 1 DAY AS TIMESTAMP))) / 3600.0 AS latency_hours
FROM (
  SELECT *, CAST(try_strptime(nullif(regexp_extract(file_name, 'access\.log-([0-9]{8})\.gz$', 1), ''), '%Y%m%d') AS DATE) AS d
  FROM file_log
)
