SELECT batch_ts, country, count(*) AS records, count(DISTINCT id) AS ids,
    count(*) FILTER (landed_at >= batch_ts + INTERVAL 24 HOUR) AS late_records
FROM (SELECT DISTINCT * FROM brewery_feed)
GROUP BY ALL
