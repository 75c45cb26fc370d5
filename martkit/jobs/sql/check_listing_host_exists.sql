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
FROM raw_hosts)
SELECT l.listing_id, l.host_id FROM cleansed_listings l
WHERE l.host_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM cleansed_hosts h WHERE h.host_id = l.host_id)
