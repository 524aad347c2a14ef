SELECT batch_ts, row_number() OVER (ORDER BY batch_ts) AS number
FROM (SELECT DISTINCT batch_ts FROM brewery_feed)
