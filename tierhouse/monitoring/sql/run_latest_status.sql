SELECT dag_id, execution_date, state
FROM dag_run
QUALIFY execution_date = max(execution_date) OVER (PARTITION BY dag_id)
ORDER BY execution_date DESC
