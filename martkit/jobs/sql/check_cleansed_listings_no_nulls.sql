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
FROM p)
SELECT * FROM cleansed_listings
WHERE listing_id IS NULL OR listing_name IS NULL OR room_type IS NULL OR minimum_nights IS NULL
   OR host_id IS NULL OR price IS NULL OR created_at IS NULL OR updated_at IS NULL
