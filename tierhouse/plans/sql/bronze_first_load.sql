SELECT $_fields, batch_ts AS start_timestamp, NULL::TIMESTAMP AS end_timestamp
FROM brewery_feed
WHERE batch_ts = (SELECT min(batch_ts) FROM brewery_feed)
