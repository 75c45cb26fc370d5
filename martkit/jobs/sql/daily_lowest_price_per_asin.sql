WITH r AS (WITH msgs AS (
  SELECT message_id, CASE WHEN json_valid(t) THEN CAST(t AS JSON) END AS doc
  FROM (SELECT message_id, nullif(trim(message_body, E' \t\n\r\x0B\x0C'), '') AS t FROM bb_raw)
),
offers AS (
  SELECT m.message_id, m.doc, u.offer, u.pos - 1 AS offer_pos
  FROM msgs m, unnest(CASE WHEN json_extract(doc, '$.Payload.AnyOfferChangedNotification.Offers') IS NULL OR json_type(json_extract(doc, '$.Payload.AnyOfferChangedNotification.Offers')) = 'NULL' THEN NULL WHEN json_type(json_extract(doc, '$.Payload.AnyOfferChangedNotification.Offers')) = 'ARRAY' THEN CAST(json_extract(doc, '$.Payload.AnyOfferChangedNotification.Offers') AS JSON[]) ELSE [json_extract(doc, '$.Payload.AnyOfferChangedNotification.Offers')] END) WITH ORDINALITY AS u(offer, pos)
),
rows AS (
  SELECT message_id, offer_pos,
         json_extract_string(doc, '$.EventTime') AS eventtime,
         json_extract_string(doc, '$.Payload.AnyOfferChangedNotification.OfferChangeTrigger.ASIN') AS asin,
         json_extract_string(doc, '$.NotificationMetadata.NotificationId') AS notificationid,
         json_extract_string(offer, '$.SellerId') AS sellerid,
         json_extract_string(offer, '$.IsBuyBoxWinner') AS isbuyboxwinner,
         json_extract_string(offer, '$.IsFulfilledByAmazon') AS isfulfilledbyamazon,
         json_extract_string(offer, '$.IsFeaturedMerchant') AS isfeaturedmerchant,
         json_extract_string(offer, '$.SellerFeedbackRating.SellerPositiveFeedbackRating') AS sellerpositivefeedbackrating,
         TRY_CAST(json_extract_string(offer, '$.ListingPrice.Amount') AS DOUBLE) AS listingpriceamount,
         json_extract_string(offer, '$.ListingPrice.CurrencyCode') AS listingpricecurrencycode
  FROM offers
)
SELECT CAST(row_number() OVER (PARTITION BY asin ORDER BY isbuyboxwinner COLLATE "binary" DESC NULLS FIRST,
              isfulfilledbyamazon COLLATE "binary" DESC NULLS FIRST, isfeaturedmerchant COLLATE "binary" ASC NULLS LAST,
              sellerpositivefeedbackrating COLLATE "binary" DESC NULLS FIRST, listingpriceamount ASC NULLS LAST,
              message_id ASC, offer_pos ASC) AS BIGINT) AS ranked,
       CAST(row_number() OVER (PARTITION BY asin ORDER BY notificationid COLLATE "binary" DESC NULLS FIRST,
              message_id ASC, offer_pos ASC) AS BIGINT) AS offerid,
       eventtime, asin, message_id, notificationid, sellerid, isbuyboxwinner, isfulfilledbyamazon,
       isfeaturedmerchant, sellerpositivefeedbackrating, listingpriceamount, listingpricecurrencycode
FROM rows)
SELECT asin, CAST(TRY_CAST(regexp_replace(eventtime, 'Z$', '') AS TIMESTAMP) AS DATE) AS day,
       CAST(count(*) AS BIGINT) AS offers, CAST(count(DISTINCT sellerid) AS BIGINT) AS sellers,
       min(listingpriceamount) AS min_price
FROM r GROUP BY 1, 2
