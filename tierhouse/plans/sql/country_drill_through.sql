SELECT id, name, country, state, city, brewery_type,
    count(*) OVER (PARTITION BY country) AS country_count,
    count(*) OVER (PARTITION BY country, state) AS state_count,
    count(*) OVER (PARTITION BY country, state, city) AS city_count,
    count(*) OVER (PARTITION BY country, state, city, brewery_type) AS type_count
FROM brewery_silver
WHERE country IS NULL OR country IN ('Ostrelland', 'Sant''Orvia', 'Kelm/Varra Union', '01', '')
