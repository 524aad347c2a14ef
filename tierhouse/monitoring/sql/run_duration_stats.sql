SELECT dag_id, count(*) AS runs, sum(seconds) AS total_seconds,
    list(seconds ORDER BY seconds)[(50 * count(*) + 99) // 100] AS p50_seconds,
    list(seconds ORDER BY seconds)[(95 * count(*) + 99) // 100] AS p95_seconds,
    max(seconds) AS max_seconds
FROM (SELECT dag_id, $_seconds AS seconds FROM dag_run)
WHERE seconds IS NOT NULL
GROUP BY dag_id
