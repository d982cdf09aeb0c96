SELECT * FROM {clean_logs_with_time}
WHERE status = 404 AND event_time >= TIMESTAMP '2024-03-10 00:00:00' AND event_time < TIMESTAMP '2024-03-17 00:00:00'
ORDER BY event_time DESC, line_id
LIMIT 100
