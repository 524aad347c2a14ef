SELECT fetch_id, page, position::INTEGER AS position, $_object_fields
FROM (
    SELECT fetch_id, page, generate_subscripts(objects, 1) AS position, unnest(objects) AS item
    FROM ($_answers) JOIN ($fetch_retry_report) USING (fetch_id)
    WHERE complete AND page BETWEEN 1 AND last_page
)
