WITH run AS (SELECT max(batch_ts) FROM brewery_feed),
snapshot AS (SELECT *, record_no AS read_order FROM brewery_feed WHERE batch_ts = (FROM run)),
bronze AS (
    SELECT * REPLACE (
        CASE WHEN end_timestamp IS NULL AND NOT EXISTS (FROM snapshot s WHERE s.id = b.id)
            THEN (FROM run) ELSE end_timestamp
        END AS end_timestamp
    )
    FROM brewery_bronze b
)
SELECT * EXCLUDE (action) FROM ($_merged)
