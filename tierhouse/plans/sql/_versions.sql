-- The history that the feed rows in `records` make on their own.
SELECT $_fields, batch_ts AS start_timestamp,
    lead(batch_ts) OVER (PARTITION BY id ORDER BY batch_ts) AS end_timestamp
FROM (
    FROM (
        SELECT *, $_comparable AS attributes FROM records WHERE id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY id, batch_ts ORDER BY record_no DESC) = 1
    )
    QUALIFY attributes IS DISTINCT FROM lag(attributes) OVER (PARTITION BY id ORDER BY batch_ts)
)
