SELECT topic, "partition", "offset",
       CASE WHEN json_type(txt, '$.user_id') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract(txt, '$.user_id') AS INTEGER) END AS user_id,
       CASE WHEN json_type(txt, '$.recipient_id') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract(txt, '$.recipient_id') AS INTEGER) END AS recipient_id,
       CASE WHEN json_type(txt, '$.message') = 'VARCHAR' THEN json_extract_string(txt, '$.message') END AS message
FROM {_decoded_messages}
WHERE jtype = 'OBJECT'
