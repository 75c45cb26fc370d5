SELECT *, md5(CAST(id AS VARCHAR) || '|' || coalesce(strftime(updated_at, '%Y-%m-%d %H:%M:%S.%g'), '')) AS scd_id,
       updated_at AS scd_updated_at, updated_at AS valid_from, CAST(NULL AS TIMESTAMP) AS valid_to
FROM raw_listings
