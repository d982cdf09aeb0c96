WITH c AS (SELECT * FROM {clean_logs_with_time}),
firsts AS (SELECT host, min(log_date) AS d FROM c GROUP BY host)
SELECT days.log_date, count(firsts.host) AS new_hosts
FROM (SELECT DISTINCT log_date FROM c) days LEFT JOIN firsts ON firsts.d = days.log_date
GROUP BY days.log_date
