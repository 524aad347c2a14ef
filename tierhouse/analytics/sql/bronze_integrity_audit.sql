WITH counted AS (
    SELECT id, count(*) AS row_count,
        count(*) FILTER (end_timestamp IS NULL) AS open_rows,
        count(*) FILTER (end_timestamp <= start_timestamp) AS bad_intervals,
        count(*) - count(DISTINCT b) AS repeated_rows
    FROM brewery_bronze b
    GROUP BY id
),
intervals AS (
    SELECT *,
        lead(start_timestamp) OVER (
            PARTITION BY id ORDER BY start_timestamp, end_timestamp NULLS LAST
        ) AS next_start
    FROM (SELECT DISTINCT id, start_timestamp, end_timestamp FROM brewery_bronze)
),
seams AS (
    SELECT id,
        count(next_start) FILTER (end_timestamp IS NULL OR end_timestamp > next_start) AS "overlaps",
        greatest(max(epoch_us(next_start) - epoch_us(end_timestamp)), 0) / 1e6 AS max_gap_seconds
    FROM intervals
    GROUP BY id
)
SELECT *, open_rows = 1 AND bad_intervals = 0 AND repeated_rows = 0 AND "overlaps" = 0 AS sound
FROM counted JOIN seams USING (id)
