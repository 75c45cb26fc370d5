WITH msgs AS (
  SELECT message_id, CASE WHEN json_valid(t) THEN CAST(t AS JSON) END AS doc
  FROM (SELECT message_id, nullif(trim(message_body, E' \t\n\r\x0B\x0C'), '') AS t FROM bb_raw)
),
o AS (SELECT json_extract_string(u.e, '$.Condition') AS condition, json_extract_string(u.e, '$.FulfillmentChannel') AS fulfillmentchannel,
             TRY_CAST(round(TRY_CAST(json_extract_string(u.e, '$.OfferCount') AS DECIMAL(38, 12))) AS BIGINT) AS n
      FROM msgs m, unnest(CASE WHEN json_extract(m.doc, '$.Payload.AnyOfferChangedNotification.Summary.NumberOfOffers') IS NULL OR json_type(json_extract(m.doc, '$.Payload.AnyOfferChangedNotification.Summary.NumberOfOffers')) = 'NULL' THEN NULL WHEN json_type(json_extract(m.doc, '$.Payload.AnyOfferChangedNotification.Summary.NumberOfOffers')) = 'ARRAY' THEN CAST(json_extract(m.doc, '$.Payload.AnyOfferChangedNotification.Summary.NumberOfOffers') AS JSON[]) ELSE [json_extract(m.doc, '$.Payload.AnyOfferChangedNotification.Summary.NumberOfOffers')] END) AS u(e)),
e AS (SELECT json_extract_string(u.e, '$.Condition') AS condition, json_extract_string(u.e, '$.FulfillmentChannel') AS fulfillmentchannel,
             TRY_CAST(round(TRY_CAST(json_extract_string(u.e, '$.OfferCount') AS DECIMAL(38, 12))) AS BIGINT) AS n
      FROM msgs m, unnest(CASE WHEN json_extract(m.doc, '$.Payload.AnyOfferChangedNotification.Summary.NumberOfBuyBoxEligibleOffers') IS NULL OR json_type(json_extract(m.doc, '$.Payload.AnyOfferChangedNotification.Summary.NumberOfBuyBoxEligibleOffers')) = 'NULL' THEN NULL WHEN json_type(json_extract(m.doc, '$.Payload.AnyOfferChangedNotification.Summary.NumberOfBuyBoxEligibleOffers')) = 'ARRAY' THEN CAST(json_extract(m.doc, '$.Payload.AnyOfferChangedNotification.Summary.NumberOfBuyBoxEligibleOffers') AS JSON[]) ELSE [json_extract(m.doc, '$.Payload.AnyOfferChangedNotification.Summary.NumberOfBuyBoxEligibleOffers')] END) AS u(e)),
oa AS (SELECT condition, fulfillmentchannel, sum(n) AS offers FROM o GROUP BY 1, 2),
ea AS (SELECT condition, fulfillmentchannel, sum(n) AS eligible FROM e GROUP BY 1, 2)
SELECT coalesce(oa.condition, ea.condition) AS condition,
       coalesce(oa.fulfillmentchannel, ea.fulfillmentchannel) AS fulfillmentchannel,
       CAST(coalesce(oa.offers, 0) AS BIGINT) AS offers, CAST(coalesce(ea.eligible, 0) AS BIGINT) AS eligible
FROM oa FULL OUTER JOIN ea
  ON oa.condition IS NOT DISTINCT FROM ea.condition AND oa.fulfillmentchannel IS NOT DISTINCT FROM ea.fulfillmentchannel
