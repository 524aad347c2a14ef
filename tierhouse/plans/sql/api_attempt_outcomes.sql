WITH requests AS (
    SELECT attempt,
        CASE
            WHEN status IS NULL THEN 'no_answer'
            WHEN status = 429 THEN 'throttled'
            WHEN status >= 400 THEN 'error_status'
            WHEN objects IS NULL THEN 'corrupt_body'
            ELSE 'answered'
        END AS outcome
    FROM ($_documents)
)
SELECT attempt, outcome, count(*) AS requests,
    count(*) / sum(count(*)) OVER (PARTITION BY attempt) AS share
FROM requests
GROUP BY attempt, outcome
