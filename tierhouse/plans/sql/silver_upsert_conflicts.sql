WITH source AS (
    SELECT id, start_timestamp, $_cleaned FROM brewery_bronze WHERE end_timestamp IS NULL
),
candidates AS (
    SELECT DISTINCT s.update_timestamp, n.* EXCLUDE (start_timestamp)
    FROM brewery_silver s JOIN source n ON n.id = s.id AND n.start_timestamp > s.update_timestamp
)
SELECT DISTINCT id FROM candidates GROUP BY id, update_timestamp HAVING count(*) > 1
