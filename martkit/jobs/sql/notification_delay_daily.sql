WITH msgs AS (
  SELECT message_id, CASE WHEN json_valid(t) THEN CAST(t AS JSON) END AS doc
  FROM (SELECT message_id, nullif(trim(message_body, E' \t\n\r\x0B\x0C'), '') AS t FROM bb_raw)
),
p AS (SELECT TRY_CAST(regexp_replace(json_extract_string(doc, '$.EventTime'), 'Z$', '') AS TIMESTAMP) AS event, TRY_CAST(regexp_replace(json_extract_string(doc, '$.NotificationMetadata.PublishTime'), 'Z$', '') AS TIMESTAMP) AS publish
      FROM msgs WHERE doc IS NOT NULL)
SELECT CAST(event AS DATE) AS day, CAST(count(*) AS BIGINT) AS messages,
       CAST(max(trunc(epoch_us(publish - event) / 1e6)) AS BIGINT) AS max_delay_seconds,
       CAST(count(*) FILTER (WHERE epoch_us(publish - event) / 1e6 > 3600) AS BIGINT) AS late
FROM p GROUP BY 1
