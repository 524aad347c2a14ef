SELECT time_bucket(INTERVAL 6 HOUR, execution_date) - to_hours(hours_back) AS period_start,
    count(*) FILTER (state = 'failed') AS fail, count(*) FILTER (state = 'success') AS success
FROM (SELECT *, unnest([0, 6, 12, 18]) AS hours_back FROM ($_outcomes))
GROUP BY ALL
