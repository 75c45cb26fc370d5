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
published AS (SELECT l.listing_id, l.listing_name, l.room_type, l.minimum_nights, l.price, l.host_id,
       h.host_name, h.is_superhost AS host_is_superhost, l.created_at,
       CASE WHEN l.updated_at IS NULL OR h.updated_at IS NULL THEN NULL
            ELSE greatest(l.updated_at, h.updated_at) END AS updated_at
FROM cleansed_listings l LEFT JOIN cleansed_hosts h ON l.host_id = h.host_id)
SELECT a AS model_rows, b AS source_rows, CASE WHEN a = b THEN 'pass' ELSE 'fail' END AS status
FROM (SELECT CAST(count(*) AS BIGINT) AS a FROM published),
     (SELECT CAST(count(*) AS BIGINT) AS b FROM raw_listings)
