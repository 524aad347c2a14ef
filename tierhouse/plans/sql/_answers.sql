SELECT fetch_id, page, attempt, objects
FROM ($_documents)
WHERE attempt BETWEEN 1 AND 3 AND status < 400 AND objects IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY fetch_id, page ORDER BY attempt) = 1
