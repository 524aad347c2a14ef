SELECT count(*) AS total_rows,
    count(*) FILTER ($_is_invalid) AS invalid_rows,
    count(*) - count(id) AS null_id,
    count(*) - count(country) AS null_country,
    count(*) - count(state) AS null_state,
    count(*) - count(city) AS null_city,
    count(*) - count(brewery_type) AS null_brewery_type,
    invalid_rows = 0 AS passed
FROM brewery_silver
