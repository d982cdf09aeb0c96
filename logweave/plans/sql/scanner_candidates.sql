SELECT host, count(DISTINCT endpoint) FILTER (WHERE status = 404) AS distinct_not_found,
       count(*) FILTER (WHERE status = 404) AS not_found, count(*) AS requests,
       (count(*) FILTER (WHERE status = 404)) / count(*)::DOUBLE AS not_found_share
FROM {clean_logs_with_time}
GROUP BY host
HAVING count(DISTINCT endpoint) FILTER (WHERE status = 404) >= 10
