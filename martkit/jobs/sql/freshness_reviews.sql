SELECT m AS max_loaded_at,
       CAST(date_diff('second', m, TIMESTAMP '2026-07-01 00:00:00') AS BIGINT) AS age_seconds,
       CASE WHEN m IS NULL THEN 'error'
            WHEN date_diff('second', m, TIMESTAMP '2026-07-01 00:00:00') <= 3600 THEN 'pass'
            WHEN date_diff('second', m, TIMESTAMP '2026-07-01 00:00:00') <= 86400 THEN 'warn'
            ELSE 'error' END AS status
FROM (SELECT max("date") AS m FROM raw_reviews)
