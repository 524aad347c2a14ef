SELECT *, transitions / sum(transitions) OVER (PARTITION BY from_type) AS share
FROM (
    SELECT trim(earlier.brewery_type, ' ') AS from_type, trim(later.brewery_type, ' ') AS to_type,
        count(*) AS transitions, count(DISTINCT id) AS listings
    FROM ($_successive_rows)
    GROUP BY ALL
)
WHERE from_type IS DISTINCT FROM to_type
