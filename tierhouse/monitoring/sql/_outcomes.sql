SELECT * FROM dag_run WHERE execution_date IS NOT NULL AND state IN ('failed', 'success')
