SELECT p.*,
    p.attempt IS NOT DISTINCT FROM a.attempt AS accepted,
    CASE WHEN accepted AND complete THEN len(objects) ELSE 0 END AS replayed_records
FROM api_pages p
JOIN ($fetch_retry_report) USING (fetch_id)
LEFT JOIN ($_answers) a USING (fetch_id, page)
WHERE page BETWEEN 1 AND last_page AND p.attempt BETWEEN 1 AND coalesce(a.attempt, 3)
