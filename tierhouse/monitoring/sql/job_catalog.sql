SELECT * EXCLUDE (schedule_interval) FROM dag_catalog ORDER BY dag_id LIMIT 50
