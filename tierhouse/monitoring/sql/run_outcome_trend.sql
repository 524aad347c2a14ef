SELECT execution_date,
    nullif(count(*) FILTER (state = 'failed'), 0) AS fail,
    nullif(count(*) FILTER (state = 'success'), 0) AS success
FROM dag_run
WHERE state IN ('failed', 'success')
GROUP BY ALL
