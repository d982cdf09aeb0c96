SELECT topic, "partition", "offset", value AS raw,
       CASE WHEN value IS NULL THEN 'null' WHEN jtype IS NULL THEN 'not_json' WHEN jtype <> 'VARCHAR' THEN 'not_a_line'
            ELSE 'incomplete' END AS reason
FROM {_message_checks}
WHERE line IS NULL OR failed
