WITH expected AS (
    SELECT id, list(DISTINCT struct_pack($_silver_values)) AS variants, max(start_timestamp) AS started
    FROM (SELECT id, start_timestamp, $_cleaned FROM brewery_bronze WHERE end_timestamp IS NULL)
    GROUP BY id
),
stored AS (
    SELECT id, list(DISTINCT struct_pack($_silver_values)) AS variants, max(update_timestamp) AS written
    FROM brewery_silver
    GROUP BY id
)
SELECT id,
    CASE
        WHEN s.id IS NULL THEN 'missing'
        WHEN e.id IS NULL THEN 'no_open_version'
        WHEN len(s.variants) > 1 OR len(e.variants) > 1 THEN 'ambiguous'
        WHEN s.variants IS NOT DISTINCT FROM e.variants THEN 'equal'
        WHEN written < started THEN 'stale'
        ELSE 'drifted'
    END AS status
FROM expected e FULL JOIN stored s USING (id)
WHERE id IS NOT NULL
