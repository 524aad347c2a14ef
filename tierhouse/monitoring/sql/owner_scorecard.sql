WITH jobs AS (
    SELECT *,
        [trim(name, ' ') FOR name IN string_split(owners, ',') IF trim(name, ' ') <> ''] AS teams
    FROM ($job_health)
),
owned AS (
    SELECT DISTINCT dag_id, runs, needs_attention, owner
    FROM (SELECT *, unnest(CASE WHEN len(teams) > 0 THEN teams ELSE [NULL] END) AS owner FROM jobs)
)
SELECT owner, count(*) AS jobs, sum(runs)::BIGINT AS runs,
    count(*) FILTER (needs_attention) AS jobs_needing_attention,
    jobs_needing_attention / count(*) AS attention_share
FROM owned
GROUP BY owner
