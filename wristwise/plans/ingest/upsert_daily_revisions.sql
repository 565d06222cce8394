WITH versions AS (
    SELECT *, record_id AS source_id FROM {{finite_days}}
    UNION ALL BY NAME
    SELECT *, revision_id AS source_id FROM {{finite_revisions}}
)
SELECT wearer_id, record_date, heart_rate, steps, sleep_hours, source_id,
    CASE WHEN revision_id IS NULL THEN 'kept' WHEN count(record_id) OVER one_day > 0 THEN 'updated' ELSE 'inserted' END
        AS change_kind
FROM versions
WHERE record_date IS NOT NULL
WINDOW one_day AS (PARTITION BY wearer_id, record_date)
QUALIFY row_number() OVER (one_day ORDER BY received_at DESC NULLS LAST, source_id DESC) = 1
