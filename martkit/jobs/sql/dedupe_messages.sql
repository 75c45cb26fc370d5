SELECT message_id, any_value(message_body) AS message_body
FROM (SELECT * FROM bb_raw UNION ALL SELECT * FROM bb_raw_next)
GROUP BY message_id
