WITH run AS (SELECT min(batch_ts) FROM brewery_feed),
snapshot AS (SELECT *, record_no AS read_order FROM brewery_feed WHERE batch_ts = (FROM run)),
bronze AS (FROM brewery_bronze)
SELECT * FROM ($_merged) WHERE action IS NOT NULL
