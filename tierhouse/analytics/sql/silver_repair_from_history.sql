WITH gaps AS (
    SELECT DISTINCT id, field
    FROM brewery_silver UNPIVOT INCLUDE NULLS (value FOR field IN (country, state, city, brewery_type))
    WHERE id IS NOT NULL AND value IS NULL
),
candidates AS (
    SELECT id, field, trim(value, ' ') AS proposed_value, start_timestamp AS source_start
    FROM brewery_bronze UNPIVOT (value FOR field IN (country, state, city, brewery_type))
    WHERE trim(value, ' ') <> ''
)
SELECT * FROM gaps LEFT JOIN candidates USING (id, field)
QUALIFY row_number() OVER (PARTITION BY id, field ORDER BY source_start DESC, proposed_value DESC) = 1
