SELECT batch_ts, field, count(*) AS row_count,
    count(*) FILTER (value IS NULL) AS nulls,
    count(*) FILTER (regexp_full_match(value, ' *')) AS blanks,
    count(*) FILTER (
        NOT regexp_full_match(value, ' *') AND (value LIKE ' %' OR value LIKE '% ')
    ) AS padded,
    count(DISTINCT value) AS distinct_values,
    max(length(value))::INTEGER AS max_length
FROM brewery_feed UNPIVOT INCLUDE NULLS (value FOR field IN ($_fields))
GROUP BY ALL
