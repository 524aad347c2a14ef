-- DuckDB counts edits in bytes, so the characters of each pair are renamed to single bytes first.
WITH named AS (
    SELECT DISTINCT id, country, state, city, string_split(lower(name), '') AS letters
    FROM brewery_silver
    WHERE id <> '' AND name <> '' AND country <> '' AND state <> '' AND city <> ''
),
pairs AS (
    SELECT a.id AS id_a, b.id AS id_b, a.letters AS one, b.letters AS other,
        list_distinct(a.letters || b.letters) AS alphabet
    FROM named a JOIN named b USING (country, state, city)
    WHERE a.id < b.id AND abs(len(a.letters) - len(b.letters)) <= 2
)
SELECT id_a, id_b,
    min(levenshtein(
        array_to_string([chr(list_position(alphabet, letter)) FOR letter IN one], ''),
        array_to_string([chr(list_position(alphabet, letter)) FOR letter IN other], '')
    ))::INTEGER AS edits
FROM pairs
GROUP BY id_a, id_b
HAVING edits <= 2
