SELECT country, state, city, brewery_type, count(*) AS "count"
FROM (SELECT $_cleaned FROM ($raw_landing) WHERE NOT $_is_invalid)
GROUP BY ALL
