SELECT country, state, city, count(*) AS listings,
    (rank() OVER (PARTITION BY country ORDER BY count(*) DESC))::INTEGER AS city_rank,
    count(*) / sum(count(*)) OVER (PARTITION BY country) AS share
FROM brewery_silver
WHERE country IS NOT NULL AND city IS NOT NULL
GROUP BY country, state, city
QUALIFY city_rank <= 10
