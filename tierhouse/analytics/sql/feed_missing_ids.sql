WITH sightings AS (
    SELECT id, batch_ts AS last_seen,
        lead(batch_ts) OVER (PARTITION BY id ORDER BY batch_ts) AS returned_at
    FROM (SELECT DISTINCT id, batch_ts FROM brewery_feed WHERE id IS NOT NULL)
)
SELECT id, last_seen, count(*)::INTEGER AS batches_missed, returned_at
FROM sightings JOIN ($_batches) ON batch_ts > last_seen AND coalesce(batch_ts < returned_at, true)
GROUP BY ALL
