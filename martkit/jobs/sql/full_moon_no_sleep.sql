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
)
SELECT is_full_moon, review_sentiment, CAST(count(*) AS BIGINT) AS reviews
FROM mart GROUP BY is_full_moon, review_sentiment
ORDER BY is_full_moon ASC NULLS LAST, review_sentiment ASC NULLS LAST
