WITH verdicts AS (
    SELECT trim(country, ' ') AS country,
        CASE
            WHEN NOT regexp_full_match(latitude, $_decimal)
                OR NOT regexp_full_match(longitude, $_decimal) THEN 'unparsable'
            WHEN latitude IS NULL OR longitude IS NULL THEN 'missing'
            WHEN abs(latitude::DOUBLE) > 90 OR abs(longitude::DOUBLE) > 180 THEN 'out_of_range'
            WHEN latitude::DOUBLE = 0 AND longitude::DOUBLE = 0 THEN 'zero'
            ELSE 'valid'
        END AS verdict
    FROM ($bronze_open_rows)
)
$_shares
