SELECT batch_ts,
    count(DISTINCT record_no) AS records,
    count(*) - count(DISTINCT record_no) AS redeliveries,
    count(DISTINCT record_no) FILTER (landed_at >= batch_ts + INTERVAL 24 HOURS) AS late_records,
    max(landed_at) AS complete_at,
    (epoch_us(max(landed_at)) - epoch_us(batch_ts)) / 1e6 AS lag_seconds
FROM brewery_feed
GROUP BY batch_ts
