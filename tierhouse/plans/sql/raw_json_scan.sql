WITH delivered AS (SELECT * FROM ($_documents) WHERE status = 200)
SELECT fetch_id, page, attempt, position::INTEGER AS position, position = 0 AS corrupt,
    $_object_fields
FROM (
    SELECT fetch_id, page, attempt, generate_subscripts(objects, 1) AS position, unnest(objects) AS item
    FROM delivered
    UNION ALL
    SELECT fetch_id, page, attempt, 0, NULL FROM delivered WHERE objects IS NULL
)
