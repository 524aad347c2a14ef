SELECT id, dag_id, execution_date, state, $_seconds AS duration_seconds
FROM dag_run
WHERE execution_date >= TIMESTAMP '2025-04-30' AND execution_date < TIMESTAMP '2025-05-08'
