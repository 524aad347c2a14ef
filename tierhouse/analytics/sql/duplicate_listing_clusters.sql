WITH contacts AS (
    SELECT id, 'id' AS kind, id AS contact FROM brewery_silver
    UNION
    SELECT id, 'phone', phone FROM brewery_silver WHERE regexp_matches(phone, '[1-9]')
    UNION
    SELECT id, 'website', trim(website_url, ' ') FROM brewery_silver
    WHERE trim(website_url, ' ') NOT IN ('', 'https://pages.example/')
),
links AS (
    SELECT DISTINCT one.id AS a, other.id AS b
    FROM contacts one JOIN contacts other USING (kind, contact)
    WHERE one.id IS NOT NULL AND other.id IS NOT NULL
)
SELECT id, component AS cluster_id, size AS cluster_size FROM ($_components)
