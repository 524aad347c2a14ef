WITH items AS (
    SELECT row_number() OVER () AS item_no, item
    FROM (SELECT unnest(objects) AS item FROM ($_documents) WHERE status = 200)
),
declared AS (SELECT column_name AS field FROM (DESCRIBE SELECT $_fields FROM brewery_bronze)),
members AS (
    SELECT member.key AS field,
        CASE member.type
            WHEN 'VARCHAR' THEN 'string'
            WHEN 'BIGINT' THEN 'number'
            WHEN 'UBIGINT' THEN 'number'
            WHEN 'DOUBLE' THEN 'number'
            ELSE lower(member.type)
        END AS json_type
    FROM items, json_each(item) AS member
    QUALIFY row_number() OVER (PARTITION BY item_no, member.key ORDER BY member.id DESC) = 1
    UNION ALL
    SELECT field, 'absent' FROM items JOIN declared ON NOT list_contains(json_keys(item), field)
)
SELECT field, json_type, count(*) AS objects, field IN (FROM declared) AS declared
FROM members
GROUP BY field, json_type
