WITH hist AS (WITH h AS (
  SELECT *, md5(CAST(id AS VARCHAR) || '|' || coalesce(strftime(updated_at, '%Y-%m-%d %H:%M:%S.%g'), '')) AS scd_id,
         updated_at AS scd_updated_at, updated_at AS valid_from, CAST(NULL AS TIMESTAMP) AS valid_to
  FROM raw_listings
),
s AS (
  SELECT *, md5(CAST(id AS VARCHAR) || '|' || coalesce(strftime(updated_at, '%Y-%m-%d %H:%M:%S.%g'), '')) AS scd_id
  FROM raw_listings_next
)
SELECT h.id, h.name, h.listing_url, h.room_type, h.minimum_nights, h.host_id, h.price, h.created_at,
       h.updated_at, h.scd_id, h.scd_updated_at, h.valid_from,
       CASE WHEN s.id IS NULL THEN TIMESTAMP '2026-07-08 00:00:00'
            WHEN s.updated_at > h.valid_from THEN s.updated_at
            ELSE NULL END AS valid_to
FROM h LEFT JOIN s ON h.id = s.id
UNION ALL
SELECT s.id, s.name, s.listing_url, s.room_type, s.minimum_nights, s.host_id, s.price, s.created_at,
       s.updated_at, s.scd_id, s.updated_at, s.updated_at, CAST(NULL AS TIMESTAMP)
FROM s LEFT JOIN h ON h.id = s.id
WHERE h.id IS NULL OR s.updated_at > h.valid_from),
v AS (
  SELECT id, valid_from, scd_id, trim(replace(price, '$', ''), E' \t\n\r\x0B\x0C') AS price_text FROM hist
),
p AS (
  SELECT id, valid_from, scd_id,
         CASE WHEN regexp_full_match(price_text, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
              THEN TRY_CAST(ROUND(TRY_CAST(price_text AS DECIMAL(38, 10)), 2) AS DECIMAL(10, 2)) END AS price
  FROM v
),
paired AS (
  SELECT id, valid_from AS changed_at,
         lag(price) OVER (PARTITION BY id ORDER BY valid_from ASC NULLS FIRST, scd_id) AS old_price,
         price AS new_price,
         lag(scd_id) OVER (PARTITION BY id ORDER BY valid_from ASC NULLS FIRST, scd_id) AS previous_version
  FROM p
)
SELECT id, changed_at, old_price, new_price, new_price - old_price AS change
FROM paired
WHERE previous_version IS NOT NULL AND old_price IS DISTINCT FROM new_price
