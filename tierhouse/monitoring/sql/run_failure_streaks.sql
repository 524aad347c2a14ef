SELECT first(id ORDER BY execution_date, id) AS first_run_id, dag_id,
    min(execution_date) AS first_failed, max(execution_date) AS last_failed, count(*) AS failures,
    last(next_date ORDER BY execution_date, id) AS recovered_at
FROM (
    SELECT *, sum((state = 'success')::INTEGER) OVER in_order AS successes,
        lead(execution_date) OVER in_order AS next_date
    FROM ($_outcomes)
    WINDOW in_order AS (PARTITION BY dag_id ORDER BY execution_date, id)
)
WHERE state = 'failed'
GROUP BY dag_id, successes
