WITH msgs AS (
  SELECT message_id, CASE WHEN json_valid(t) THEN CAST(t AS JSON) END AS doc
  FROM (SELECT message_id, nullif(trim(message_body, E' \t\n\r\x0B\x0C'), '') AS t FROM bb_raw)
),
per_message AS (
  SELECT m.message_id, m.doc,
         list_min(list_transform(CASE WHEN json_extract(m.doc, '$.Payload.AnyOfferChangedNotification.Offers') IS NULL OR json_type(json_extract(m.doc, '$.Payload.AnyOfferChangedNotification.Offers')) = 'NULL' THEN NULL WHEN json_type(json_extract(m.doc, '$.Payload.AnyOfferChangedNotification.Offers')) = 'ARRAY' THEN CAST(json_extract(m.doc, '$.Payload.AnyOfferChangedNotification.Offers') AS JSON[]) ELSE [json_extract(m.doc, '$.Payload.AnyOfferChangedNotification.Offers')] END, lambda o: TRY_CAST(json_extract_string(o, '$.ListingPrice.Amount') AS DOUBLE) + TRY_CAST(json_extract_string(o, '$.Shipping.Amount') AS DOUBLE))) AS cheapest_landed,
         list_min(list_transform(CASE WHEN json_extract(m.doc, '$.Payload.AnyOfferChangedNotification.Summary.BuyBoxPrices') IS NULL OR json_type(json_extract(m.doc, '$.Payload.AnyOfferChangedNotification.Summary.BuyBoxPrices')) = 'NULL' THEN NULL WHEN json_type(json_extract(m.doc, '$.Payload.AnyOfferChangedNotification.Summary.BuyBoxPrices')) = 'ARRAY' THEN CAST(json_extract(m.doc, '$.Payload.AnyOfferChangedNotification.Summary.BuyBoxPrices') AS JSON[]) ELSE [json_extract(m.doc, '$.Payload.AnyOfferChangedNotification.Summary.BuyBoxPrices')] END, lambda b: TRY_CAST(json_extract_string(b, '$.LandedPrice.Amount') AS DOUBLE))) AS buybox_landed
  FROM msgs m
),
offers AS (
  SELECT p.doc, p.cheapest_landed, p.buybox_landed, u.offer
  FROM per_message p, unnest(CASE WHEN json_extract(p.doc, '$.Payload.AnyOfferChangedNotification.Offers') IS NULL OR json_type(json_extract(p.doc, '$.Payload.AnyOfferChangedNotification.Offers')) = 'NULL' THEN NULL WHEN json_type(json_extract(p.doc, '$.Payload.AnyOfferChangedNotification.Offers')) = 'ARRAY' THEN CAST(json_extract(p.doc, '$.Payload.AnyOfferChangedNotification.Offers') AS JSON[]) ELSE [json_extract(p.doc, '$.Payload.AnyOfferChangedNotification.Offers')] END) AS u(offer)
)
SELECT json_extract_string(doc, '$.NotificationMetadata.NotificationId') AS notificationid,
       json_extract_string(offer, '$.SellerId') AS sellerid,
       TRY_CAST(json_extract_string(offer, '$.ListingPrice.Amount') AS DOUBLE) + TRY_CAST(json_extract_string(offer, '$.Shipping.Amount') AS DOUBLE) AS landed_price,
       cheapest_landed, buybox_landed,
       TRY_CAST(json_extract_string(offer, '$.ListingPrice.Amount') AS DOUBLE) + TRY_CAST(json_extract_string(offer, '$.Shipping.Amount') AS DOUBLE) - cheapest_landed AS above_cheapest,
       CASE json_extract_string(offer, '$.IsBuyBoxWinner') WHEN 'true' THEN true WHEN 'false' THEN false END AS isbuyboxwinner
FROM offers
