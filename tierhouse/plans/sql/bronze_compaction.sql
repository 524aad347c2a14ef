WITH distinct_rows AS (SELECT DISTINCT * FROM brewery_bronze WHERE id IS NOT NULL),
cleaned AS (
    SELECT id, start_timestamp, end_timestamp, $_cleaned
    FROM distinct_rows
    WHERE id NOT IN (SELECT id FROM distinct_rows GROUP BY id, start_timestamp HAVING count(*) > 1)
),
islands AS (
    SELECT *,
        row_number() OVER (PARTITION BY id ORDER BY start_timestamp)
            - row_number() OVER (PARTITION BY id, $_silver_values ORDER BY start_timestamp) AS island
    FROM cleaned
),
periods AS (
    SELECT id, $_silver_values, min(start_timestamp) AS valid_from,
        last(end_timestamp ORDER BY start_timestamp) AS last_end, count(*) AS versions
    FROM islands
    GROUP BY id, $_silver_values, island
)
SELECT id, $_silver_values, valid_from,
    coalesce(lead(valid_from) OVER (PARTITION BY id ORDER BY valid_from), last_end) AS valid_to,
    versions
FROM periods
