SELECT id, batch_ts, $_cleaned
FROM brewery_feed
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY batch_ts DESC, record_no DESC) = 1
