WITH msgs AS (
  SELECT message_id, CASE WHEN json_valid(t) THEN CAST(t AS JSON) END AS doc
  FROM (SELECT message_id, nullif(trim(message_body, E' \t\n\r\x0B\x0C'), '') AS t FROM bb_raw)
),
offers AS (
  SELECT m.message_id, m.doc, u.offer, u.pos - 1 AS offer_pos
  FROM msgs m, unnest(CASE WHEN json_extract(doc, '$.Payload.AnyOfferChangedNotification.Offers') IS NULL OR json_type(json_extract(doc, '$.Payload.AnyOfferChangedNotification.Offers')) = 'NULL' THEN NULL WHEN json_type(json_extract(doc, '$.Payload.AnyOfferChangedNotification.Offers')) = 'ARRAY' THEN CAST(json_extract(doc, '$.Payload.AnyOfferChangedNotification.Offers') AS JSON[]) ELSE [json_extract(doc, '$.Payload.AnyOfferChangedNotification.Offers')] END) WITH ORDINALITY AS u(offer, pos)
),
rows AS (
  SELECT message_id, offer_pos, TRY_CAST(regexp_replace(json_extract_string(doc, '$.EventTime'), 'Z$', '') AS TIMESTAMP) AS eventtime,
         json_extract_string(offer, '$.SellerId') AS sellerid,
         CASE json_extract_string(offer, '$.IsFeaturedMerchant') WHEN 'true' THEN true WHEN 'false' THEN false END AS isfeaturedmerchant,
         CASE json_extract_string(offer, '$.IsFulfilledByAmazon') WHEN 'true' THEN true WHEN 'false' THEN false END AS isfulfilledbyamazon
  FROM offers
),
numbered AS (
  SELECT *, CAST(row_number() OVER (ORDER BY eventtime ASC NULLS LAST, message_id ASC, offer_pos ASC) AS BIGINT) AS id
  FROM rows
)
SELECT id, eventtime, sellerid, isfeaturedmerchant, isfulfilledbyamazon,
       md5(sellerid || strftime(eventtime, '%Y-%m-%d %H:%M:%S.%g') || CAST(isfeaturedmerchant AS VARCHAR)
           || CAST(isfulfilledbyamazon AS VARCHAR) || CAST(id AS VARCHAR)) AS surrogate_key,
       TIMESTAMP '2026-07-01 00:00:00' AS updated_at
FROM numbered
