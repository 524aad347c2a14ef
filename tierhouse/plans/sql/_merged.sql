-- Bronze after merging `snapshot`, whose rows have a read_order, at the time in `run`.
WITH latest AS (
    SELECT *, $_comparable AS attributes FROM snapshot
    QUALIFY id IS NULL OR row_number() OVER (PARTITION BY id ORDER BY read_order DESC) = 1
),
stored AS (
    SELECT b.*,
        CASE WHEN end_timestamp IS NULL AND EXISTS (
            FROM latest n WHERE n.id = b.id AND n.attributes <> b.attributes
        ) THEN 'close' END AS action
    FROM (SELECT *, $_comparable AS attributes FROM bronze) b
)
SELECT action, $_fields, start_timestamp,
    CASE WHEN action = 'close' THEN (FROM run) ELSE end_timestamp END AS end_timestamp
FROM stored
UNION ALL
SELECT 'insert', $_fields, (FROM run), NULL
FROM latest n
WHERE NOT EXISTS (FROM stored s WHERE s.id = n.id AND s.end_timestamp IS NULL AND s.action IS NULL)
