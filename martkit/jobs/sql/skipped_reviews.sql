WITH fact AS (SELECT md5(coalesce(CAST(listing_id AS VARCHAR), '_dbt_utils_surrogate_key_null_') || '-' ||
           coalesce(strftime("date", '%Y-%m-%d %H:%M:%S.%g'), '_dbt_utils_surrogate_key_null_') || '-' ||
           coalesce(reviewer_name, '_dbt_utils_surrogate_key_null_') || '-' ||
           coalesce(comments, '_dbt_utils_surrogate_key_null_')) AS review_id,
       listing_id, "date" AS review_date, reviewer_name, comments AS review_text,
       sentiment AS review_sentiment
FROM raw_reviews
WHERE comments IS NOT NULL),
offered AS (SELECT * FROM raw_reviews UNION ALL SELECT * FROM raw_reviews_next),
cand AS (
  SELECT md5(coalesce(CAST(listing_id AS VARCHAR), '_dbt_utils_surrogate_key_null_') || '-' ||
             coalesce(strftime("date", '%Y-%m-%d %H:%M:%S.%g'), '_dbt_utils_surrogate_key_null_') || '-' ||
             coalesce(reviewer_name, '_dbt_utils_surrogate_key_null_') || '-' ||
             coalesce(comments, '_dbt_utils_surrogate_key_null_')) AS review_id,
         "date" AS review_date
  FROM offered WHERE comments IS NOT NULL
)
SELECT CAST(review_date AS DATE) AS day, CAST(count(*) AS BIGINT) AS skipped,
       CAST(count(*) FILTER (WHERE review_date = (SELECT max(review_date) FROM fact)) AS BIGINT) AS at_latest
FROM cand
WHERE review_date <= (SELECT max(review_date) FROM fact)
  AND review_id NOT IN (SELECT review_id FROM fact)
GROUP BY 1
