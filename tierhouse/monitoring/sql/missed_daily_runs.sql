WITH missed AS (
    SELECT dag_id,
        unnest(generate_series(min(execution_date)::DATE, DATE '2025-05-07', INTERVAL 1 DAY))::DATE AS day
    FROM dag_run JOIN dag_catalog USING (dag_id)
    WHERE is_active AND schedule_interval = '@daily'
    GROUP BY dag_id
    EXCEPT
    SELECT dag_id, execution_date::DATE FROM dag_run
)
SELECT dag_id, min(day) AS first_day, max(day) AS last_day, count(*)::INTEGER AS days
FROM (
    SELECT *, day - (row_number() OVER (PARTITION BY dag_id ORDER BY day))::INTEGER AS stretch
    FROM missed
)
GROUP BY dag_id, stretch
