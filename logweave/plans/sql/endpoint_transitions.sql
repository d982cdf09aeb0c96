SELECT prev_endpoint AS from_endpoint, endpoint AS to_endpoint, count(*) AS transitions
FROM {_sessionized}
WHERE NOT is_new
GROUP BY 1, 2
