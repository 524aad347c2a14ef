-- Each distinct bronze row with each distinct row of its id at the next greater start.
WITH numbered AS (
    SELECT *, dense_rank() OVER (PARTITION BY id ORDER BY start_timestamp) AS number
    FROM (SELECT DISTINCT * FROM brewery_bronze)
)
SELECT earlier.id, earlier, later
FROM numbered earlier JOIN numbered later ON later.id = earlier.id AND later.number = earlier.number + 1
