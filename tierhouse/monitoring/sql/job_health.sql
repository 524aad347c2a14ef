WITH activity AS (
    SELECT dag_id, count(*) AS runs,
        avg((state = 'success')::INTEGER) FILTER (state IN ('success', 'failed')) AS success_rate
    FROM dag_run
    GROUP BY dag_id
)
SELECT dag_id, c.dag_id IS NOT NULL AS in_catalog, owners, coalesce(runs, 0) AS runs, success_rate,
    execution_date AS last_execution_date, state AS last_state,
    coalesce(is_active, false) AND state IS DISTINCT FROM 'success' AS needs_attention
FROM dag_catalog c FULL JOIN activity USING (dag_id) LEFT JOIN ($_last_runs) USING (dag_id)
