SELECT *,
    concat_ws(
        ',',
        if(id IS NULL, 'id', NULL),
        if(country IS NULL, 'country', NULL),
        if(state IS NULL, 'state', NULL),
        if(city IS NULL, 'city', NULL),
        if(brewery_type IS NULL, 'brewery_type', NULL)
    ) AS null_fields
FROM brewery_silver
WHERE $_is_invalid
