WITH records AS (
    SELECT user_id, event_type, ts::DATE::TIMESTAMP AS start_timestamp
    FROM events
    WHERE user_id IS NOT NULL AND ts IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY user_id, ts::DATE ORDER BY ts DESC, event_id DESC, event_type DESC NULLS LAST
    ) = 1
),
changes AS (
    FROM records
    QUALIFY coalesce(event_type, '') IS DISTINCT FROM
        lag(coalesce(event_type, '')) OVER (PARTITION BY user_id ORDER BY start_timestamp)
)
SELECT *, lead(start_timestamp) OVER (PARTITION BY user_id ORDER BY start_timestamp) AS end_timestamp
FROM changes
