WITH cleansed_hosts AS (SELECT id AS host_id, coalesce(name, 'Anonymous') AS host_name, is_superhost, created_at, updated_at
FROM raw_hosts)
SELECT 'unique' AS check_name, 'host_id' AS column_name, CAST(host_id AS VARCHAR) AS value,
       CAST(count(*) AS BIGINT) AS failures
FROM cleansed_hosts WHERE host_id IS NOT NULL GROUP BY host_id HAVING count(*) > 1
UNION ALL
SELECT 'not_null', 'host_id', NULL, 1 FROM cleansed_hosts WHERE host_id IS NULL
UNION ALL
SELECT 'not_null', 'host_name', NULL, 1 FROM cleansed_hosts WHERE host_name IS NULL
UNION ALL
SELECT 'accepted_values', 'is_superhost', is_superhost, CAST(count(*) AS BIGINT)
FROM cleansed_hosts WHERE is_superhost IS NOT NULL AND is_superhost NOT IN ('t', 'f')
GROUP BY is_superhost
