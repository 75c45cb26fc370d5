WITH msgs AS (
  SELECT message_id, CASE WHEN json_valid(t) THEN CAST(t AS JSON) END AS doc
  FROM (SELECT message_id, nullif(trim(message_body, E' \t\n\r\x0B\x0C'), '') AS t FROM (SELECT message_id, any_value(message_body) AS message_body FROM (SELECT * FROM bb_raw UNION ALL SELECT * FROM bb_raw_next) GROUP BY message_id))
),
offers AS (
  SELECT m.message_id, m.doc, u.offer, u.pos - 1 AS offer_pos
  FROM msgs m, unnest(CASE WHEN json_extract(doc, '$.Payload.AnyOfferChangedNotification.Offers') IS NULL OR json_type(json_extract(doc, '$.Payload.AnyOfferChangedNotification.Offers')) = 'NULL' THEN NULL WHEN json_type(json_extract(doc, '$.Payload.AnyOfferChangedNotification.Offers')) = 'ARRAY' THEN CAST(json_extract(doc, '$.Payload.AnyOfferChangedNotification.Offers') AS JSON[]) ELSE [json_extract(doc, '$.Payload.AnyOfferChangedNotification.Offers')] END) WITH ORDINALITY AS u(offer, pos)
)
SELECT TRY_CAST(regexp_replace(json_extract_string(doc, '$.EventTime'), 'Z$', '') AS TIMESTAMP) AS eventtime,
       json_extract_string(doc, '$.NotificationMetadata.NotificationId') AS notificationid,
       CASE json_extract_string(offer, '$.IsFeaturedMerchant') WHEN 'true' THEN true WHEN 'false' THEN false END AS isfeaturedmerchant,
       CASE json_extract_string(offer, '$.IsFulfilledByAmazon') WHEN 'true' THEN true WHEN 'false' THEN false END AS isfulfilledbyamazon,
       CASE json_extract_string(offer, '$.IsBuyBoxWinner') WHEN 'true' THEN true WHEN 'false' THEN false END AS isbuyboxwinner,
       TRY_CAST(json_extract_string(offer, '$.ListingPrice.Amount') AS DOUBLE) AS listingprice,
       CASE json_extract_string(offer, '$.PrimeInformation.IsOfferNationalPrime') WHEN 'true' THEN true WHEN 'false' THEN false END AS isoffernationalprime,
       CASE json_extract_string(offer, '$.PrimeInformation.IsOfferPrime') WHEN 'true' THEN true WHEN 'false' THEN false END AS isofferprime,
       TRY_CAST(round(TRY_CAST(json_extract_string(offer, '$.SellerFeedbackRating.SellerPositiveFeedbackRating') AS DECIMAL(38, 12))) AS BIGINT) AS sellerpositivefeedbackrating,
       coalesce(TRY_CAST(round(TRY_CAST(json_extract_string(offer, '$.SellerFeedbackRating.FeedbackCount') AS DECIMAL(38, 12))) AS BIGINT), TRY_CAST(round(TRY_CAST(json_extract_string(offer, '$.SellerFeedbackRating.SellerFeedbackCount') AS DECIMAL(38, 12))) AS BIGINT)) AS sellerfeedbackcount,
       json_extract_string(offer, '$.ShippingTime.AvailabilityType') AS availabilitytype,
       TRY_CAST(round(TRY_CAST(json_extract_string(offer, '$.ShippingTime.MaximumHours') AS DECIMAL(38, 12))) AS BIGINT) AS maximumhours,
       TRY_CAST(round(TRY_CAST(json_extract_string(offer, '$.ShippingTime.MinimumHours') AS DECIMAL(38, 12))) AS BIGINT) AS minimumhours,
       TRY_CAST(json_extract_string(offer, '$.Shipping.Amount') AS DOUBLE) AS shippingcost,
       json_extract_string(offer, '$.SellerId') AS sellerid,
       CASE json_extract_string(offer, '$.ShipsDomestically') WHEN 'true' THEN true WHEN 'false' THEN false END AS shipsdomestically
FROM offers
