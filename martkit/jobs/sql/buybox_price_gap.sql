WITH lp AS (WITH msgs AS (
  SELECT message_id, CASE WHEN json_valid(t) THEN CAST(t AS JSON) END AS doc
  FROM (SELECT message_id, nullif(trim(message_body, E' \t\n\r\x0B\x0C'), '') AS t FROM bb_raw)
)
SELECT json_extract_string(m.doc, '$.NotificationMetadata.NotificationId') AS notificationid,
       json_extract_string(u.e, '$.Condition') AS condition,
       json_extract_string(u.e, '$.FulfillmentChannel') AS fulfillmentchannel,
       TRY_CAST(json_extract_string(u.e, '$.LandedPrice.Amount') AS DOUBLE) AS landedpriceamount,
       json_extract_string(u.e, '$.LandedPrice.CurrencyCode') AS landedpricecurrencycode,
       TRY_CAST(json_extract_string(u.e, '$.ListingPrice.Amount') AS DOUBLE) AS listingpriceamount,
       TRY_CAST(json_extract_string(u.e, '$.Shipping.Amount') AS DOUBLE) AS shippingprice
FROM msgs m, unnest(CASE WHEN json_extract(m.doc, '$.Payload.AnyOfferChangedNotification.Summary.LowestPrices') IS NULL OR json_type(json_extract(m.doc, '$.Payload.AnyOfferChangedNotification.Summary.LowestPrices')) = 'NULL' THEN NULL WHEN json_type(json_extract(m.doc, '$.Payload.AnyOfferChangedNotification.Summary.LowestPrices')) = 'ARRAY' THEN CAST(json_extract(m.doc, '$.Payload.AnyOfferChangedNotification.Summary.LowestPrices') AS JSON[]) ELSE [json_extract(m.doc, '$.Payload.AnyOfferChangedNotification.Summary.LowestPrices')] END) AS u(e)),
ns AS (WITH msgs AS (
  SELECT message_id, CASE WHEN json_valid(t) THEN CAST(t AS JSON) END AS doc
  FROM (SELECT message_id, nullif(trim(message_body, E' \t\n\r\x0B\x0C'), '') AS t FROM bb_raw)
)
SELECT json_extract_string(m.doc, '$.NotificationMetadata.NotificationId') AS notificationid,
       TRY_CAST(json_extract_string(bb.e, '$.LandedPrice.Amount') AS DOUBLE) AS bb_landingprice,
       TRY_CAST(json_extract_string(bb.e, '$.ListingPrice.Amount') AS DOUBLE) AS bb_listingprice,
       TRY_CAST(json_extract_string(bb.e, '$.Shipping.Amount') AS DOUBLE) AS bb_shippingcost,
       json_extract_string(bb.e, '$.Shipping.CurrencyCode') AS bb_shippingcurrencycode,
       TRY_CAST(json_extract_string(sm.e, '$.ListPrice.Amount') AS DOUBLE) AS listpriceamount
FROM msgs m,
     unnest(CASE WHEN json_extract(m.doc, '$.Payload.AnyOfferChangedNotification.Summary.BuyBoxPrices') IS NULL OR json_type(json_extract(m.doc, '$.Payload.AnyOfferChangedNotification.Summary.BuyBoxPrices')) = 'NULL' THEN NULL WHEN json_type(json_extract(m.doc, '$.Payload.AnyOfferChangedNotification.Summary.BuyBoxPrices')) = 'ARRAY' THEN CAST(json_extract(m.doc, '$.Payload.AnyOfferChangedNotification.Summary.BuyBoxPrices') AS JSON[]) ELSE [json_extract(m.doc, '$.Payload.AnyOfferChangedNotification.Summary.BuyBoxPrices')] END) AS bb(e),
     unnest(CASE WHEN json_extract(m.doc, '$.Payload.AnyOfferChangedNotification.Summary') IS NULL OR json_type(json_extract(m.doc, '$.Payload.AnyOfferChangedNotification.Summary')) = 'NULL' THEN NULL WHEN json_type(json_extract(m.doc, '$.Payload.AnyOfferChangedNotification.Summary')) = 'ARRAY' THEN CAST(json_extract(m.doc, '$.Payload.AnyOfferChangedNotification.Summary') AS JSON[]) ELSE [json_extract(m.doc, '$.Payload.AnyOfferChangedNotification.Summary')] END) AS sm(e)),
lo AS (SELECT notificationid, min(landedpriceamount) AS lowest_landed FROM lp
       WHERE notificationid IS NOT NULL GROUP BY notificationid),
bb AS (SELECT notificationid, min(bb_landingprice) AS buybox_landed FROM ns
       WHERE notificationid IS NOT NULL GROUP BY notificationid)
SELECT lo.notificationid, lo.lowest_landed, bb.buybox_landed, bb.buybox_landed - lo.lowest_landed AS gap
FROM lo LEFT JOIN bb ON lo.notificationid = bb.notificationid
