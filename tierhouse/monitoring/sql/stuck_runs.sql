WITH usual AS (
    SELECT dag_id, max($_seconds) AS longest_success_seconds
    FROM dag_run
    WHERE state = 'success'
    GROUP BY dag_id
)
SELECT id, dag_id, state, coalesce(start_date, execution_date) AS pending_since,
    (epoch_us(TIMESTAMP '2025-05-08') - epoch_us(pending_since)) / 1e6 AS pending_seconds,
    longest_success_seconds
FROM dag_run LEFT JOIN usual USING (dag_id)
WHERE state IN ('queued', 'running') AND pending_seconds > greatest(longest_success_seconds, 3600)
