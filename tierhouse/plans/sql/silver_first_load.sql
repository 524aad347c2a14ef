SELECT id, $_cleaned, TIMESTAMP '2025-05-08 12:00:00' AS update_timestamp
FROM brewery_bronze
WHERE end_timestamp IS NULL
