WITH records AS (
    SELECT *, $_comparable AS attributes FROM brewery_feed
    QUALIFY id IS NULL OR row_number() OVER (PARTITION BY id, batch_ts ORDER BY record_no DESC) = 1
),
stored AS (SELECT *, $_comparable AS attributes FROM brewery_bronze),
compared AS (
    SELECT *, lag(attributes) OVER (PARTITION BY id ORDER BY batch_ts) AS previous FROM records
)
SELECT $_fields, start_timestamp,
    coalesce(
        end_timestamp,
        (SELECT min(batch_ts) FROM records r WHERE r.id = s.id AND r.attributes <> s.attributes)
    ) AS end_timestamp
FROM stored s
UNION ALL
SELECT $_fields, batch_ts,
    (
        SELECT min(r.batch_ts) FROM records r
        WHERE r.id = c.id AND r.batch_ts > c.batch_ts AND r.attributes <> c.attributes
    )
FROM compared c
WHERE id IS NULL OR previous <> attributes OR (previous IS NULL AND NOT EXISTS (
    FROM stored s WHERE s.id = c.id AND s.end_timestamp IS NULL AND s.attributes = c.attributes
))
