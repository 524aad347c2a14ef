FROM ($gold_by_location) WHERE country IS DISTINCT FROM 'Ostrelland'
UNION ALL
SELECT country, state, city, brewery_type, count(*)
FROM ($silver_first_load)
WHERE country = 'Ostrelland'
GROUP BY ALL
