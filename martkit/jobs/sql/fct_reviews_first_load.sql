SELECT md5(coalesce(CAST(listing_id AS VARCHAR), '_dbt_utils_surrogate_key_null_') || '-' ||
           coalesce(strftime("date", '%Y-%m-%d %H:%M:%S.%g'), '_dbt_utils_surrogate_key_null_') || '-' ||
           coalesce(reviewer_name, '_dbt_utils_surrogate_key_null_') || '-' ||
           coalesce(comments, '_dbt_utils_surrogate_key_null_')) AS review_id,
       listing_id, "date" AS review_date, reviewer_name, comments AS review_text,
       sentiment AS review_sentiment
FROM raw_reviews
WHERE comments IS NOT NULL
