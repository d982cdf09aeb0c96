SELECT endpoint, count(*) AS not_found, CAST(row_number() OVER (ORDER BY count(*) DESC, endpoint) AS INTEGER) AS rank
FROM {clean_logs_with_time}
WHERE status = 404
GROUP BY endpoint
QUALIFY rank <= 10
