WITH unresolved AS (
    FROM ($_outcomes)
    QUALIFY NOT bool_or(state = 'success') OVER (PARTITION BY dag_id ORDER BY execution_date DESC, id DESC)
)
SELECT *, (SELECT count(*) FROM unresolved u WHERE u.dag_id = l.dag_id) AS failures_since_success
FROM ($_last_runs) l
