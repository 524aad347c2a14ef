WITH new_bronze AS (FROM brewery_bronze)
FROM ($_upserted)
