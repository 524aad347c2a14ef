WITH days AS (
    SELECT execution_date::DATE AS day, count(*) AS finished, count(*) FILTER (state = 'failed') AS failed
    FROM ($_outcomes)
    GROUP BY ALL
)
SELECT d.day, d.finished, d.failed, d.failed / d.finished AS failure_rate,
    sum(w.failed) / sum(w.finished) AS baseline_rate,
    coalesce(d.failed * sum(w.finished) > 2 * sum(w.failed) * d.finished, false) AS anomaly
FROM days d LEFT JOIN days w ON w.day BETWEEN d.day - 7 AND d.day - 1
GROUP BY d.day, d.finished, d.failed
