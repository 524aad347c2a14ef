SELECT id, update_timestamp,
    max(start_timestamp) FILTER (
        start_timestamp <= update_timestamp AND coalesce(end_timestamp > update_timestamp, true)
    ) AS source_start,
    count(DISTINCT start_timestamp) FILTER (start_timestamp > update_timestamp) AS newer_versions,
    min(start_timestamp) FILTER (start_timestamp > update_timestamp) AS behind_since
FROM (SELECT DISTINCT id, update_timestamp FROM brewery_silver WHERE id IS NOT NULL)
LEFT JOIN brewery_bronze USING (id)
GROUP BY id, update_timestamp
