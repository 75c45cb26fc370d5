WITH stays AS (
  SELECT DISTINCT listing_id, "date", reviewer_name, comments
  FROM raw_reviews WHERE comments IS NOT NULL),
texts AS (
  SELECT *, trim(replace(price, '$', ''), E' \t\n\r\x0B\x0C') AS price_text FROM raw_listings),
listings AS (
  SELECT id, host_id, CASE WHEN minimum_nights = 0 THEN 1 ELSE minimum_nights END AS nights,
         CASE WHEN regexp_full_match(price_text, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
              THEN TRY_CAST(ROUND(TRY_CAST(price_text AS DECIMAL(38, 10)), 2) AS DECIMAL(10, 2))
         END AS price
  FROM texts)
SELECT host_id, CAST(date_trunc('month', "date") AS date) AS month, count(*) AS stays,
       count(CASE WHEN nights >= 1 THEN price END) AS valued_stays,
       CAST(sum(CASE WHEN nights >= 1 THEN nights * price END) AS double) AS revenue
FROM stays JOIN listings ON listing_id = id
GROUP BY ALL
