WITH cells AS (SELECT *, 'duration_minutes' AS metric, raw_minutes AS v FROM {{sleep_segments}})
SELECT * FROM (
    SELECT reading_id, wearer_id, ts,
        last_value(sleep_stage IGNORE NULLS) OVER (PARTITION BY wearer_id ORDER BY i) AS sleep_stage,
        filled AS duration_minutes, is_outlier
    FROM {{filled_and_flagged}}
)
WHERE sleep_stage IS NOT NULL OR duration_minutes IS NOT NULL
