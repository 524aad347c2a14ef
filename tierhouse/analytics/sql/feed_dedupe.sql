SELECT batch_ts, record_no, $_fields, count(*) OVER (PARTITION BY batch_ts, id) AS copies
FROM brewery_feed
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY batch_ts, id ORDER BY record_no DESC) = 1
