SELECT country, state, city, brewery_type,
    count(*) FILTER (in_silver) AS gold_count,
    count(*) FILTER (NOT in_silver) AS bronze_count,
    gold_count - bronze_count AS excess
FROM (
    SELECT country, state, city, brewery_type, true AS in_silver FROM brewery_silver
    UNION ALL
    SELECT country, state, city, brewery_type, false FROM ($silver_first_load)
)
GROUP BY country, state, city, brewery_type
HAVING excess <> 0
