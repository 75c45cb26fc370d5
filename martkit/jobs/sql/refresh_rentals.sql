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
cleansed_hosts AS (SELECT id AS host_id, coalesce(name, 'Anonymous') AS host_name, is_superhost, created_at, updated_at
FROM raw_hosts),
fact AS (SELECT md5(coalesce(CAST(listing_id AS VARCHAR), '_dbt_utils_surrogate_key_null_') || '-' ||
           coalesce(strftime("date", '%Y-%m-%d %H:%M:%S.%g'), '_dbt_utils_surrogate_key_null_') || '-' ||
           coalesce(reviewer_name, '_dbt_utils_surrogate_key_null_') || '-' ||
           coalesce(comments, '_dbt_utils_surrogate_key_null_')) AS review_id,
       listing_id, "date" AS review_date, reviewer_name, comments AS review_text,
       sentiment AS review_sentiment
FROM raw_reviews
WHERE comments IS NOT NULL),
published AS (SELECT l.listing_id, l.listing_name, l.room_type, l.minimum_nights, l.price, l.host_id,
       h.host_name, h.is_superhost AS host_is_superhost, l.created_at,
       CASE WHEN l.updated_at IS NULL OR h.updated_at IS NULL THEN NULL
            ELSE greatest(l.updated_at, h.updated_at) END AS updated_at
FROM cleansed_listings l LEFT JOIN cleansed_hosts h ON l.host_id = h.host_id),
r AS (
  SELECT 1 AS o, 'dim_listings_cleansed' AS model, 'unique' AS check_name, 'listing_id' AS column_name,
         (SELECT count(*) FROM (SELECT listing_id FROM cleansed_listings WHERE listing_id IS NOT NULL
                                GROUP BY listing_id HAVING count(*) > 1)) AS failures, true AS blocking
  UNION ALL SELECT 2, 'dim_listings_cleansed', 'not_null', 'listing_id',
         (SELECT count(*) FROM cleansed_listings WHERE listing_id IS NULL), true
  UNION ALL SELECT 3, 'dim_listings_cleansed', 'not_null', 'host_id',
         (SELECT count(*) FROM cleansed_listings WHERE host_id IS NULL), true
  UNION ALL SELECT 4, 'dim_listings_cleansed', 'relationships', 'host_id',
         (SELECT count(*) FROM cleansed_listings l WHERE l.host_id IS NOT NULL AND NOT EXISTS
            (SELECT 1 FROM cleansed_hosts h WHERE h.host_id = l.host_id)), true
  UNION ALL SELECT 5, 'dim_listings_cleansed', 'accepted_values', 'room_type',
         (SELECT count(DISTINCT room_type) FROM cleansed_listings WHERE room_type NOT IN
            ('Entire home/apt', 'Private room', 'Shared room', 'Hotel room')), true
  UNION ALL SELECT 6, 'dim_listings_cleansed', 'positive_value', 'minimum_nights',
         (SELECT count(*) FROM cleansed_listings WHERE minimum_nights < 1), true
  UNION ALL SELECT 7, 'dim_listings_cleansed', 'consistent_created_at', NULL,
         (SELECT count(*) FROM cleansed_listings l JOIN fact f ON l.listing_id = f.listing_id
          WHERE l.created_at >= f.review_date), true
  UNION ALL SELECT 8, 'dim_listings_cleansed', 'dim_listings_minimum_nights', NULL,
         (SELECT least(count(*), 10) FROM cleansed_listings WHERE minimum_nights < 1), true
  UNION ALL SELECT 9, 'dim_listings_cleansed', 'no_nulls_in_columns', NULL,
         (SELECT count(*) FROM cleansed_listings WHERE listing_id IS NULL OR listing_name IS NULL
            OR room_type IS NULL OR minimum_nights IS NULL OR host_id IS NULL OR price IS NULL
            OR created_at IS NULL OR updated_at IS NULL), true
  UNION ALL SELECT 10, 'dim_hosts_cleansed', 'unique', 'host_id',
         (SELECT count(*) FROM (SELECT host_id FROM cleansed_hosts WHERE host_id IS NOT NULL
                                GROUP BY host_id HAVING count(*) > 1)), true
  UNION ALL SELECT 11, 'dim_hosts_cleansed', 'not_null', 'host_id',
         (SELECT count(*) FROM cleansed_hosts WHERE host_id IS NULL), true
  UNION ALL SELECT 12, 'dim_hosts_cleansed', 'not_null', 'host_name',
         (SELECT count(*) FROM cleansed_hosts WHERE host_name IS NULL), true
  UNION ALL SELECT 13, 'dim_hosts_cleansed', 'accepted_values', 'is_superhost',
         (SELECT count(DISTINCT is_superhost) FROM cleansed_hosts WHERE is_superhost NOT IN ('t', 'f')), true
  UNION ALL SELECT 14, 'dim_listings_w_hosts', 'quantile_between', 'price',
         (SELECT CASE WHEN coalesce(quantile_cont(CAST(price AS DOUBLE), 0.99) BETWEEN 50 AND 500, false)
                      THEN 0 ELSE 1 END FROM published), false
  UNION ALL SELECT 15, 'dim_listings_w_hosts', 'max_between', 'price',
         (SELECT CASE WHEN max(price) IS NULL OR max(price) <= 500 THEN 0 ELSE 1 END FROM published), false
  UNION ALL SELECT 16, 'dim_listings_w_hosts', 'row_count_equal', NULL,
         (SELECT CASE WHEN (SELECT count(*) FROM published) = (SELECT count(*) FROM raw_listings)
                      THEN 0 ELSE 1 END), false
)
SELECT model, check_name, column_name, CAST(failures AS BIGINT) AS failures,
       CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status, blocking
FROM r ORDER BY o
