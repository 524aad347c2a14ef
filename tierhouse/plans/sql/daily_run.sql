-- Holds for data in which some fetch is complete and bronze keeps an open row.
WITH new_bronze AS ($bronze_ingest),
new_silver AS ($_upserted),
validation AS (SELECT count(*) AS invalid FROM new_silver WHERE $_is_invalid),
gold AS (SELECT DISTINCT country, state, city, brewery_type FROM new_silver)
SELECT 1 AS step_no, 'bronze' AS step, 'success' AS state, count(*) AS row_count FROM new_bronze
UNION ALL
SELECT 2, 'silver', 'success', count(*) FROM new_silver
UNION ALL
SELECT 3, 'validation', if(invalid = 0, 'success', 'failed'), invalid FROM validation
UNION ALL
SELECT 4, 'gold', if(invalid = 0, 'success', 'upstream_failed'),
    if(invalid = 0, (SELECT count(*) FROM gold), NULL)
FROM validation
