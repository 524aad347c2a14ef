FROM (
    SELECT trim(earlier.country, ' ') AS from_country, trim(earlier.state, ' ') AS from_state,
        trim(earlier.city, ' ') AS from_city, trim(later.country, ' ') AS to_country,
        trim(later.state, ' ') AS to_state, trim(later.city, ' ') AS to_city,
        count(*) AS moves, count(DISTINCT id) AS listings, max(later.start_timestamp) AS last_moved_at
    FROM ($_successive_rows)
    GROUP BY ALL
)
WHERE from_country <> '' AND from_state <> '' AND from_city <> ''
    AND to_country <> '' AND to_state <> '' AND to_city <> ''
    AND [from_country, from_state, from_city] <> [to_country, to_state, to_city]
