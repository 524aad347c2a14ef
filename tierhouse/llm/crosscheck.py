"""DuckDB reference queries for the corpus logic expressible in SQL. Not designed to scale."""

_WORDS = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"

SOURCE_TARGETS_SQL = f"""
WITH sized AS (SELECT doc_id, source, len({_WORDS}) AS size FROM documents),
sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
        (row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1 AS weight
    FROM sized
    GROUP BY source
),
-- The words per unit of weight if all sources that fill up earlier stop at their cap.
levels AS (
    SELECT (sum(source_size) OVER () - 3 * (sum(source_size) OVER filled - source_size))
        / (sum(weight) OVER () - sum(weight) OVER filled + weight) AS level
    FROM sources
    WINDOW filled AS (ORDER BY source_size / weight, source ROWS UNBOUNDED PRECEDING)
)
SELECT doc_id, size, source_size,
    least(3 * source_size, weight * (SELECT max(level) FROM levels))::DOUBLE AS target
FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source
"""

RULE_STATISTICS_SQL = rf"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS whole, {_WORDS} AS words,
        list_filter(
            string_split(whole, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')
        ) AS lines
    FROM documents
),
windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 1)) AS first,
        unnest(list_transform(range(1, len(words) - 1), lambda n: words[n:n + 2])) AS three
    FROM split
),
repeats AS (
    SELECT doc_id, count(DISTINCT first + step) AS covered
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1), range(3) steps(step)
    GROUP BY doc_id
)
SELECT doc_id,
    len(words) AS n_words,
    length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(covered, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN repeats USING (doc_id)
"""
