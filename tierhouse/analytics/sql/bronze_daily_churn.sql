WITH debuts AS (
    SELECT min(start_timestamp)::DATE AS debut FROM brewery_bronze WHERE id IS NOT NULL GROUP BY id
)
SELECT day,
    (SELECT count(*) FROM brewery_bronze WHERE start_timestamp::DATE = day) AS opened,
    (SELECT count(*) FROM brewery_bronze WHERE end_timestamp::DATE = day) AS closed,
    (SELECT count(*) FROM debuts WHERE debut = day) AS new_ids,
    (
        SELECT count(*) FROM brewery_bronze
        WHERE start_timestamp < day + 1 AND (end_timestamp IS NULL OR end_timestamp >= day + 1)
    ) AS open_at_end
FROM ($_days)
