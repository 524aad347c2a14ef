SELECT * REPLACE (
    CASE WHEN end_timestamp <= TIMESTAMP '2025-04-15 12:00:00' THEN end_timestamp END AS end_timestamp
)
FROM brewery_bronze
WHERE start_timestamp <= TIMESTAMP '2025-04-15 12:00:00'
