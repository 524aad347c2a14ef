-- The smallest id that each id reaches over `links`, which lists both directions and loops.
WITH RECURSIVE reached(id, other) AS (
    SELECT a, b FROM links
    UNION
    SELECT id, b FROM reached JOIN links ON a = other
)
SELECT id, min(other) AS component, count(*) AS size FROM reached GROUP BY id
