WITH punctual AS (
    WITH records AS (FROM brewery_feed WHERE landed_at < batch_ts + INTERVAL 24 HOUR)
    $_versions
),
corrected AS (
    WITH records AS (FROM brewery_feed)
    $_versions
)
SELECT id, start_timestamp, p.end_timestamp AS old_end, c.end_timestamp AS new_end,
    CASE
        WHEN p.id IS NULL THEN 'added'
        WHEN c.id IS NULL THEN 'removed'
        WHEN p.end_timestamp IS DISTINCT FROM c.end_timestamp THEN 'new_end'
        ELSE 'none'
    END AS correction
FROM punctual p FULL JOIN corrected c USING (id, start_timestamp)
