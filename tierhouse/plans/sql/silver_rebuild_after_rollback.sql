WITH restored AS (SELECT id, $_cleaned FROM ($bronze_rollback) WHERE end_timestamp IS NULL),
stamps AS (
    SELECT struct_pack(id, $_silver_values) AS listing, max(update_timestamp) AS written
    FROM brewery_silver
    WHERE update_timestamp <= TIMESTAMP '2025-04-15 12:00:00'
    GROUP BY ALL
)
SELECT restored.*,
    coalesce(written, TIMESTAMP '2025-04-15 12:00:00') AS update_timestamp,
    count(*) OVER (PARTITION BY country, state, city, brewery_type) AS gold_count
FROM restored LEFT JOIN stamps ON listing IS NOT DISTINCT FROM struct_pack(id, $_silver_values)
