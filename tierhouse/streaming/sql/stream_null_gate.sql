SELECT date_trunc('hour', landed_at) AS hour_start, count(*) AS records,
    count(*) FILTER ($_is_invalid) AS invalid_records, invalid_records = 0 AS passed
FROM (SELECT DISTINCT * FROM brewery_feed)
GROUP BY hour_start
