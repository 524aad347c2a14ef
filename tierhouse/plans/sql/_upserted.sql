-- The stored silver table after a refresh from `new_bronze`.
WITH source AS (SELECT id, start_timestamp, $_cleaned FROM new_bronze WHERE end_timestamp IS NULL),
stored AS MATERIALIZED (SELECT row_number() OVER () AS row_no, * FROM brewery_silver),
agreed AS (
    FROM (
        SELECT DISTINCT s.row_no, n.* EXCLUDE (start_timestamp)
        FROM stored s JOIN source n ON n.id = s.id AND n.start_timestamp > s.update_timestamp
    )
    QUALIFY count(*) OVER (PARTITION BY row_no) = 1
)
SELECT id, $_silver_values, update_timestamp FROM stored ANTI JOIN agreed USING (row_no)
UNION ALL
SELECT id, $_silver_values, TIMESTAMP '2025-05-08 12:00:00' FROM agreed
UNION ALL
SELECT id, $_silver_values, TIMESTAMP '2025-05-08 12:00:00' FROM source ANTI JOIN stored USING (id)
