WITH cells AS (
    FROM (
        SELECT * EXCLUDE (end_timestamp),
            dense_rank() OVER (PARTITION BY id ORDER BY start_timestamp) AS number
        FROM brewery_bronze
    )
    UNPIVOT INCLUDE NULLS (value FOR field IN (COLUMNS(* EXCLUDE (id, start_timestamp, number))))
)
SELECT DISTINCT a.id, b.start_timestamp AS changed_at, a.field, a.value AS old_value,
    b.value AS new_value
FROM cells a JOIN cells b ON a.id = b.id AND a.field = b.field AND b.number = a.number + 1
WHERE $_field_differs
