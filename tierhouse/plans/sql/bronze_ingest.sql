WITH run AS (SELECT TIMESTAMP '2025-05-08 12:00:00'),
snapshot AS (SELECT *, [fetch_id, page, position] AS read_order FROM ($raw_landing)),
bronze AS (FROM brewery_bronze)
SELECT * EXCLUDE (action) FROM ($_merged)
