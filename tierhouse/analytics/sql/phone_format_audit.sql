WITH verdicts AS (
    SELECT trim(country, ' ') AS country, regexp_replace(phone, '[^0-9]', '', 'g') AS digits,
        CASE
            WHEN phone IS NULL THEN 'missing'
            WHEN digits = '' THEN 'no_digits'
            WHEN digits LIKE '0%' THEN 'leading_zero'
            WHEN length(digits) < 8 THEN 'too_short'
            WHEN length(digits) > 15 THEN 'too_long'
            ELSE 'plausible'
        END AS verdict
    FROM ($bronze_open_rows)
)
$_shares
