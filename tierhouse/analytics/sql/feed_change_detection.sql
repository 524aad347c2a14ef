WITH sent AS (
    FROM (SELECT $_fields FROM ($feed_dedupe) WHERE batch_ts = (SELECT min(batch_ts) FROM brewery_feed))
    UNPIVOT INCLUDE NULLS (value FOR field IN (COLUMNS(* EXCLUDE (id))))
),
stored AS (
    FROM (SELECT $_fields FROM brewery_bronze WHERE id IS NOT NULL AND end_timestamp IS NULL)
    UNPIVOT INCLUDE NULLS (value FOR field IN (COLUMNS(* EXCLUDE (id))))
),
compared AS (
    SELECT id, count(a.id) > 0 AS is_sent, count(b.id) > 0 AS is_stored,
        string_agg(DISTINCT field, ',' ORDER BY field) FILTER ($_field_differs) AS differing
    FROM sent a FULL JOIN stored b USING (id, field)
    GROUP BY id
)
SELECT id,
    CASE
        WHEN NOT is_stored THEN 'new'
        WHEN NOT is_sent THEN 'absent'
        WHEN differing IS NOT NULL THEN 'changed'
        ELSE 'unchanged'
    END AS change,
    if(is_sent AND is_stored, differing, NULL) AS changed_columns
FROM compared
