WITH cleansed_listings AS (WITH p AS (
  SELECT *, trim(replace(price, '$', ''), E' \t\n\r\x0B\x0C') AS price_text FROM raw_listings
)
SELECT id AS listing_id, name AS listing_name, room_type,
       CASE WHEN minimum_nights = 0 THEN 1 ELSE minimum_nights END AS minimum_nights,
       host_id,
       CASE WHEN regexp_full_match(price_text, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
            THEN TRY_CAST(ROUND(TRY_CAST(price_text AS DECIMAL(38, 10)), 2) AS DECIMAL(10, 2))
       END AS price,
       created_at, updated_at
FROM p),
fact AS (SELECT md5(coalesce(CAST(listing_id AS VARCHAR), '_dbt_utils_surrogate_key_null_') || '-' ||
           coalesce(strftime("date", '%Y-%m-%d %H:%M:%S.%g'), '_dbt_utils_surrogate_key_null_') || '-' ||
           coalesce(reviewer_name, '_dbt_utils_surrogate_key_null_') || '-' ||
           coalesce(comments, '_dbt_utils_surrogate_key_null_')) AS review_id,
       listing_id, "date" AS review_date, reviewer_name, comments AS review_text,
       sentiment AS review_sentiment
FROM raw_reviews
WHERE comments IS NOT NULL)
SELECT l.listing_id, l.created_at, f.review_id, f.review_date
FROM cleansed_listings l JOIN fact f ON l.listing_id = f.listing_id
WHERE l.created_at >= f.review_date
