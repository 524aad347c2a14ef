WITH points AS ($_points),
links AS (
    SELECT DISTINCT a.id AS a, b.id AS b
    FROM points a JOIN points b ON b.latitude BETWEEN a.latitude - 0.002 AND a.latitude + 0.002
    WHERE $_distance <= 0.2
)
SELECT id, component AS district_id, size AS district_size FROM ($_components) WHERE size >= 3
