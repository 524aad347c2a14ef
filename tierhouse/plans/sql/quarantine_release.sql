WITH proposals AS (
    SELECT id, map(list(field), list(proposed_value)) AS proposed
    FROM ($silver_repair_from_history)
    GROUP BY id
),
judged AS (
    SELECT *,
        CASE WHEN NOT $_is_invalid THEN 'valid'
            WHEN id IS NOT NULL
                AND coalesce(country, proposed['country']) IS NOT NULL
                AND coalesce(state, proposed['state']) IS NOT NULL
                AND coalesce(city, proposed['city']) IS NOT NULL
                AND coalesce(brewery_type, proposed['brewery_type']) IS NOT NULL THEN 'released'
            ELSE 'quarantined'
        END AS status
    FROM brewery_silver LEFT JOIN proposals USING (id)
),
moved AS (
    SELECT * EXCLUDE (proposed) FROM judged WHERE status <> 'released'
    UNION ALL
    SELECT * EXCLUDE (proposed) REPLACE (
        coalesce(country, proposed['country']) AS country,
        coalesce(state, proposed['state']) AS state,
        coalesce(city, proposed['city']) AS city,
        coalesce(brewery_type, proposed['brewery_type']) AS brewery_type
    )
    FROM judged WHERE status = 'released'
)
SELECT *,
    CASE WHEN status <> 'quarantined' THEN
        count(*) OVER (PARTITION BY status = 'quarantined', country, state, city, brewery_type)
    END AS gold_count
FROM moved
