WITH msgs_run1 AS (
  SELECT message_id, CASE WHEN json_valid(t) THEN CAST(t AS JSON) END AS doc
  FROM (SELECT message_id, nullif(trim(message_body, E' \t\n\r\x0B\x0C'), '') AS t FROM bb_raw)
),
offers_run1 AS (
  SELECT m.message_id, m.doc, u.offer, u.pos - 1 AS offer_pos
  FROM msgs_run1 m, unnest(CASE WHEN json_extract(doc, '$.Payload.AnyOfferChangedNotification.Offers') IS NULL OR json_type(json_extract(doc, '$.Payload.AnyOfferChangedNotification.Offers')) = 'NULL' THEN NULL WHEN json_type(json_extract(doc, '$.Payload.AnyOfferChangedNotification.Offers')) = 'ARRAY' THEN CAST(json_extract(doc, '$.Payload.AnyOfferChangedNotification.Offers') AS JSON[]) ELSE [json_extract(doc, '$.Payload.AnyOfferChangedNotification.Offers')] END) WITH ORDINALITY AS u(offer, pos)
),
rows_run1 AS (
  SELECT message_id, offer_pos, TRY_CAST(regexp_replace(json_extract_string(doc, '$.EventTime'), 'Z$', '') AS TIMESTAMP) AS eventtime,
         json_extract_string(offer, '$.SellerId') AS sellerid,
         CASE json_extract_string(offer, '$.IsFeaturedMerchant') WHEN 'true' THEN true WHEN 'false' THEN false END AS isfeaturedmerchant,
         CASE json_extract_string(offer, '$.IsFulfilledByAmazon') WHEN 'true' THEN true WHEN 'false' THEN false END AS isfulfilledbyamazon
  FROM offers_run1
),
numbered_run1 AS (
  SELECT *, CAST(row_number() OVER (ORDER BY eventtime ASC NULLS LAST, message_id ASC, offer_pos ASC) AS BIGINT) AS id
  FROM rows_run1
),
run1 AS (
SELECT id, eventtime, sellerid, isfeaturedmerchant, isfulfilledbyamazon,
       md5(sellerid || strftime(eventtime, '%Y-%m-%d %H:%M:%S.%g') || CAST(isfeaturedmerchant AS VARCHAR)
           || CAST(isfulfilledbyamazon AS VARCHAR) || CAST(id AS VARCHAR)) AS surrogate_key,
       TIMESTAMP '2026-07-01 00:00:00' AS updated_at
FROM numbered_run1
),
msgs_run2 AS (
  SELECT message_id, CASE WHEN json_valid(t) THEN CAST(t AS JSON) END AS doc
  FROM (SELECT message_id, nullif(trim(message_body, E' \t\n\r\x0B\x0C'), '') AS t FROM (SELECT * FROM bb_raw UNION ALL SELECT * FROM bb_raw_next))
),
offers_run2 AS (
  SELECT m.message_id, m.doc, u.offer, u.pos - 1 AS offer_pos
  FROM msgs_run2 m, unnest(CASE WHEN json_extract(doc, '$.Payload.AnyOfferChangedNotification.Offers') IS NULL OR json_type(json_extract(doc, '$.Payload.AnyOfferChangedNotification.Offers')) = 'NULL' THEN NULL WHEN json_type(json_extract(doc, '$.Payload.AnyOfferChangedNotification.Offers')) = 'ARRAY' THEN CAST(json_extract(doc, '$.Payload.AnyOfferChangedNotification.Offers') AS JSON[]) ELSE [json_extract(doc, '$.Payload.AnyOfferChangedNotification.Offers')] END) WITH ORDINALITY AS u(offer, pos)
),
rows_run2 AS (
  SELECT message_id, offer_pos, TRY_CAST(regexp_replace(json_extract_string(doc, '$.EventTime'), 'Z$', '') AS TIMESTAMP) AS eventtime,
         json_extract_string(offer, '$.SellerId') AS sellerid,
         CASE json_extract_string(offer, '$.IsFeaturedMerchant') WHEN 'true' THEN true WHEN 'false' THEN false END AS isfeaturedmerchant,
         CASE json_extract_string(offer, '$.IsFulfilledByAmazon') WHEN 'true' THEN true WHEN 'false' THEN false END AS isfulfilledbyamazon
  FROM offers_run2
),
numbered_run2 AS (
  SELECT *, CAST(row_number() OVER (ORDER BY eventtime ASC NULLS LAST, message_id ASC, offer_pos ASC) AS BIGINT) AS id
  FROM rows_run2
),
run2 AS (
SELECT id, eventtime, sellerid, isfeaturedmerchant, isfulfilledbyamazon,
       md5(sellerid || strftime(eventtime, '%Y-%m-%d %H:%M:%S.%g') || CAST(isfeaturedmerchant AS VARCHAR)
           || CAST(isfulfilledbyamazon AS VARCHAR) || CAST(id AS VARCHAR)) AS surrogate_key,
       TIMESTAMP '2026-07-08 00:00:00' AS updated_at
FROM numbered_run2
),
matched AS (
  SELECT t.id, t.eventtime, t.sellerid, s.isfeaturedmerchant, s.isfulfilledbyamazon, t.surrogate_key, t.updated_at
  FROM run1 t JOIN run2 s ON t.surrogate_key = s.surrogate_key
)
SELECT * FROM matched
UNION ALL
SELECT * FROM run1 t WHERE t.surrogate_key IS NULL
   OR NOT EXISTS (SELECT 1 FROM run2 s WHERE s.surrogate_key = t.surrogate_key)
UNION ALL
SELECT * FROM run2 s WHERE s.surrogate_key IS NULL
   OR NOT EXISTS (SELECT 1 FROM run1 t WHERE t.surrogate_key = s.surrogate_key)
