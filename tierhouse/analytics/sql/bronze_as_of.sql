SELECT *
FROM brewery_bronze
WHERE start_timestamp <= TIMESTAMP '2025-04-01 12:00:00'
    AND (end_timestamp IS NULL OR end_timestamp > TIMESTAMP '2025-04-01 12:00:00')
