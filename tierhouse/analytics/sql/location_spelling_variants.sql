SELECT country, state, city, listings,
    first(city) OVER (same_city ORDER BY listings DESC, city) AS canonical_city,
    (sum(listings) OVER same_city)::BIGINT AS merged_listings
FROM (
    SELECT country, state, city, count(*) AS listings,
        regexp_replace(lower(strip_accents(city)), '[^\p{L}\p{Nd}]', '', 'g') AS folded
    FROM brewery_silver
    WHERE city IS NOT NULL
    GROUP BY ALL
)
WINDOW same_city AS (PARTITION BY country, state, folded)
