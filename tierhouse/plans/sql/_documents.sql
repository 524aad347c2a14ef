-- The request log with each body's objects, or null unless it is an array of objects.
SELECT *,
    CASE WHEN json_valid(body) THEN
        CASE WHEN json_type(body) = 'ARRAY'
            AND len(list_filter(json_type(body, '$[*]'), lambda t: t <> 'OBJECT')) = 0
            THEN json_extract(body, '$[*]')
        END
    END AS objects
FROM api_pages
