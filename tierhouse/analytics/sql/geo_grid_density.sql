WITH types AS (
    SELECT cells_per_degree, floor(latitude * cells_per_degree)::INTEGER AS cell_y,
        floor(longitude * cells_per_degree)::INTEGER AS cell_x, brewery_type, count(*) AS n
    FROM (SELECT *, unnest([1, 4, 16]) AS cells_per_degree FROM brewery_silver WHERE $_is_located)
    GROUP BY ALL
)
SELECT cells_per_degree, cell_y, cell_x, sum(n)::BIGINT AS listings,
    first(brewery_type ORDER BY n DESC, brewery_type) FILTER (brewery_type IS NOT NULL) AS top_type
FROM types
GROUP BY ALL
