SELECT r.listing_id, CAST(count(*) AS BIGINT) AS reviews, max(r."date") AS last_review
FROM raw_reviews r
WHERE r.listing_id IS NOT NULL AND r.listing_id NOT IN (SELECT id FROM raw_listings WHERE id IS NOT NULL)
GROUP BY r.listing_id
