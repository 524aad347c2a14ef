SELECT (4 - bit_count(grouping(country, state, city, brewery_type)))::INTEGER AS level,
    country, state, city, brewery_type, count(*) AS "count"
FROM brewery_silver
GROUP BY ROLLUP (country, state, city, brewery_type)
