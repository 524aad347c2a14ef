WITH points AS ($_points),
nearest AS (
    SELECT a.*, b.id AS nearest_id, $_distance AS distance_km
    FROM points a JOIN points b ON b.latitude BETWEEN a.latitude - 0.25 AND a.latitude + 0.25
    WHERE a.id <> b.id AND distance_km <= 25
    QUALIFY row_number() OVER (PARTITION BY a.id, a.latitude, a.longitude ORDER BY distance_km, b.id) = 1
)
SELECT * FROM points LEFT JOIN nearest USING (id, latitude, longitude)
