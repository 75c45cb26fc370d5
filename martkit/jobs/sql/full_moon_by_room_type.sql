WITH fact AS (SELECT md5(coalesce(CAST(listing_id AS VARCHAR), '_dbt_utils_surrogate_key_null_') || '-' ||
           coalesce(strftime("date", '%Y-%m-%d %H:%M:%S.%g'), '_dbt_utils_surrogate_key_null_') || '-' ||
           coalesce(reviewer_name, '_dbt_utils_surrogate_key_null_') || '-' ||
           coalesce(comments, '_dbt_utils_surrogate_key_null_')) AS review_id,
       listing_id, "date" AS review_date, reviewer_name, comments AS review_text,
       sentiment AS review_sentiment
FROM raw_reviews
WHERE comments IS NOT NULL),
mart AS (
  SELECT f.*, CASE WHEN CAST(f.review_date AS DATE) IN
                        (SELECT CAST(full_moon_date + INTERVAL 1 DAY AS DATE) FROM full_moon_dates)
                   THEN 'full moon' ELSE 'not full moon' END AS is_full_moon
  FROM fact f
),
cleansed_listings AS (WITH p AS (
  SELECT *, trim(replace(price, '$', ''), E' \t\n\r\x0B\x0C') AS price_text FROM raw_listings
)
SELECT id AS listing_id, name AS listing_name, room_type,
       CASE WHEN minimum_nights = 0 THEN 1 ELSE minimum_nights END AS minimum_nights,
       host_id,
       CASE WHEN regexp_full_match(price_text, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
            THEN TRY_CAST(ROUND(TRY_CAST(price_text AS DECIMAL(38, 10)), 2) AS DECIMAL(10, 2))
       END AS price,
       created_at, updated_at
FROM p)
SELECT l.room_type, m.is_full_moon, CAST(count(*) AS BIGINT) AS reviews,
       CAST(count(*) FILTER (WHERE m.review_sentiment = 'negative') AS BIGINT) AS negative,
       count(*) FILTER (WHERE m.review_sentiment = 'negative') / count(*)::DOUBLE AS negative_share
FROM mart m LEFT JOIN cleansed_listings l ON m.listing_id = l.listing_id
GROUP BY l.room_type, m.is_full_moon
