WITH new_bronze AS ($bronze_ingest)
SELECT country, state, city, brewery_type, count(*) AS "count"
FROM ($_upserted)
WHERE NOT $_is_invalid
GROUP BY ALL
