SELECT country, verdict, count(*) AS listings,
    count(*) / sum(count(*)) OVER (PARTITION BY country) AS share
FROM verdicts
GROUP BY country, verdict
