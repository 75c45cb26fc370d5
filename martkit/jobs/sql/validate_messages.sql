SELECT message_id,
       CASE WHEN message_body IS NULL THEN 'null'
            WHEN trim(message_body, E' \t\n\r\x0B\x0C') = '' THEN 'blank'
            ELSE 'invalid_json' END AS reason
FROM bb_raw
WHERE message_body IS NULL OR trim(message_body, E' \t\n\r\x0B\x0C') = ''
   OR NOT json_valid(trim(message_body, E' \t\n\r\x0B\x0C'))
