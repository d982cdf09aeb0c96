SELECT CASE WHEN value IS NULL THEN 'null' WHEN jtype IS NULL THEN 'not_json' WHEN jtype = 'VARCHAR' THEN 'log_line'
            WHEN jtype = 'OBJECT' THEN 'chat_message' ELSE 'other_json' END AS kind,
       count(*) AS messages, count(*) FILTER (WHERE jtype = 'VARCHAR' AND NOT failed) AS clean
FROM {_message_checks}
GROUP BY 1
