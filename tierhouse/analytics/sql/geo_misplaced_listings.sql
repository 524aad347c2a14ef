WITH entries AS (
    SELECT DISTINCT id, country, state, city, latitude, longitude
    FROM brewery_silver
    WHERE id IS NOT NULL AND $_is_located
),
centres AS (
    SELECT country, state, city,
        list(latitude ORDER BY latitude)[(count(*) + 1) // 2] AS latitude,
        list(longitude ORDER BY longitude)[(count(*) + 1) // 2] AS longitude
    FROM entries
    GROUP BY country, state, city
    HAVING count(*) >= 3
)
SELECT a.*, $_distance AS distance_km, distance_km > 200 AS misplaced
FROM entries a JOIN centres b USING (country, state, city)
