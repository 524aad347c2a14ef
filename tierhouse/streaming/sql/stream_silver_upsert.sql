WITH latest AS ($_latest_cleaned)
SELECT s.* FROM brewery_silver s ANTI JOIN latest n ON n.id = s.id AND s.update_timestamp < n.batch_ts
UNION ALL BY NAME
SELECT n.* RENAME (batch_ts AS update_timestamp)
FROM brewery_silver s JOIN latest n ON n.id = s.id AND s.update_timestamp < n.batch_ts
UNION ALL BY NAME
SELECT * RENAME (batch_ts AS update_timestamp) FROM latest ANTI JOIN brewery_silver USING (id)
