SELECT execution_date, fail
FROM ($run_outcome_trend)
WHERE fail IS NOT NULL
ORDER BY execution_date DESC NULLS LAST
LIMIT 50
