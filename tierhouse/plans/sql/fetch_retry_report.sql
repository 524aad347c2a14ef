WITH answers AS ($_answers),
asked AS (
    SELECT fetch_id, unnest(generate_series(1, count(*) + 1)) AS page FROM api_pages GROUP BY fetch_id
),
ends AS (
    SELECT fetch_id, objects IS NOT NULL AS complete, page::INTEGER AS last_page
    FROM asked LEFT JOIN answers USING (fetch_id, page)
    WHERE objects IS NULL OR len(objects) = 0
    QUALIFY row_number() OVER (PARTITION BY fetch_id ORDER BY page) = 1
)
SELECT *,
    (
        SELECT coalesce(sum(len(objects)), 0) FROM answers a
        WHERE a.fetch_id = e.fetch_id AND e.complete AND a.page BETWEEN 1 AND e.last_page
    )::BIGINT AS records,
    (
        SELECT count(*) FROM api_pages p LEFT JOIN answers a USING (fetch_id, page)
        WHERE p.fetch_id = e.fetch_id AND p.page BETWEEN 1 AND e.last_page
            AND p.attempt BETWEEN 1 AND 3 AND (a.attempt IS NULL OR p.attempt < a.attempt)
    ) AS failed_attempts
FROM ends e
