WITH pieces AS (
    SELECT day::DATE AS day, greatest(start_date, day) AS since, end_date
    FROM (
        SELECT *, unnest(range(start_date::DATE::TIMESTAMP, end_date, INTERVAL 1 DAY)) AS day
        FROM dag_run
        WHERE end_date > start_date
    )
),
loads AS (
    SELECT i.day, i.since, count(*) AS active
    FROM (SELECT DISTINCT day, since FROM pieces) i
    JOIN pieces p ON p.day = i.day AND p.since <= i.since AND i.since < p.end_date
    GROUP BY ALL
)
SELECT day, (SELECT count(*) FROM pieces p WHERE p.day = l.day) AS active_runs,
    active AS peak_runs, since AS peak_at
FROM loads l
QUALIFY row_number() OVER (PARTITION BY day ORDER BY active DESC, since) = 1
