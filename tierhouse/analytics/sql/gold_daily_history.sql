SELECT day, trim(country, ' ') AS country, trim(state, ' ') AS state,
    trim(brewery_type, ' ') AS brewery_type, count(*) AS "count"
FROM ($_days) JOIN brewery_bronze
    ON start_timestamp <= day + INTERVAL 12 HOUR
    AND (end_timestamp IS NULL OR end_timestamp > day + INTERVAL 12 HOUR)
GROUP BY ALL
