WITH c AS (
  SELECT topic, "partition", arg_max(end_offset, batch_id) AS c
  FROM offset_commits WHERE committed_at IS NOT NULL GROUP BY topic, "partition"),
l AS (SELECT topic, "partition", max("offset") + 1 AS latest_offset FROM topic_messages GROUP BY topic, "partition")
SELECT l."partition", CAST(coalesce(c.c, 0) AS BIGINT) AS committed_offset, l.latest_offset,
       l.latest_offset - coalesce(c.c, 0) AS backlog
FROM l LEFT JOIN c ON c.topic = l.topic AND c."partition" = l."partition"
