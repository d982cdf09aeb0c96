-- Each message with its payload text (valid UTF-8 only), JSON type and decoded log line.
SELECT topic, "partition", "offset", "timestamp", value, txt, jtype,
       CASE WHEN jtype = 'VARCHAR' THEN regexp_replace(json_extract_string(txt, '$'), '(\r\n|\r|\n)$', '') END AS line
FROM (
  SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) THEN json_type(txt) END AS jtype
  FROM (SELECT *, try(decode(value)) AS txt FROM topic_messages) a
) b
