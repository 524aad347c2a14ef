WITH batches AS ($_batches),
records AS (
    SELECT id, number, $_comparable AS attributes, min(number) OVER (PARTITION BY id) AS debut
    FROM ($feed_dedupe) JOIN batches USING (batch_ts)
),
pairs AS (
    SELECT coalesce(now.number, before.number + 1) AS number,
        CASE
            WHEN now.id IS NULL THEN 'removed'
            WHEN now.number = now.debut THEN 'added'
            WHEN before.id IS NULL THEN 'returned'
            WHEN now.attributes <> before.attributes THEN 'changed'
            ELSE 'unchanged'
        END AS kind
    FROM records now FULL JOIN records before ON now.id = before.id AND now.number = before.number + 1
)
SELECT batch_ts,
    count(*) FILTER (kind <> 'removed') AS ids,
    count(*) FILTER (kind = 'added') AS added,
    count(*) FILTER (kind = 'returned') AS returned,
    count(*) FILTER (kind = 'changed') AS changed,
    count(*) FILTER (kind = 'unchanged') AS unchanged,
    count(*) FILTER (kind = 'removed') AS removed
FROM batches LEFT JOIN pairs USING (number)
GROUP BY batch_ts
