SELECT batch_ts, id, count(*) AS row_count, count(DISTINCT record_no) AS records,
    count(DISTINCT $_comparable) AS variants, variants > 1 AS ambiguous
FROM brewery_feed
WHERE id IS NOT NULL
GROUP BY batch_ts, id
HAVING count(*) > 1
