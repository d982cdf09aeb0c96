SELECT value AS payload, count(*) AS copies, count(DISTINCT "partition") AS partitions,
       min("timestamp") AS first_timestamp, max("timestamp") AS last_timestamp
FROM topic_messages WHERE value IS NOT NULL
GROUP BY value HAVING count(*) >= 2
