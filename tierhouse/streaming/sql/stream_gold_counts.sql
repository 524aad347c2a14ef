SELECT country, state, city, brewery_type, count(*) AS "count" FROM ($_latest_cleaned) GROUP BY ALL
