SELECT country, state, city, brewery_type, count(*) AS "count" FROM brewery_silver GROUP BY ALL
