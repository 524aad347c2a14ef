SELECT dag_id, id AS run_id, execution_date, state
FROM dag_run
WHERE execution_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY dag_id ORDER BY execution_date DESC, id DESC) = 1
