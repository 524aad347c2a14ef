SELECT country, state, city, brewery_type,
    count(*) FILTER (was) AS previous_count,
    count(*) FILTER (stays AND NOT was) AS added,
    count(*) FILTER (was AND NOT stays) AS removed,
    count(*) FILTER (stays) AS "count"
FROM (
    SELECT $_cleaned,
        start_timestamp <= TIMESTAMP '2025-04-23 12:00:00'
            AND coalesce(end_timestamp > TIMESTAMP '2025-04-23 12:00:00', true) AS was,
        start_timestamp <= TIMESTAMP '2025-04-30 12:00:00'
            AND coalesce(end_timestamp > TIMESTAMP '2025-04-30 12:00:00', true) AS stays
    FROM brewery_bronze
)
WHERE was OR stays
GROUP BY ALL
