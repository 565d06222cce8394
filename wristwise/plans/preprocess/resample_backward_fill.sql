WITH grid AS (SELECT 15 AS step), bins AS {{mixed_bins}}
SELECT wearer_id, bin_start, v1 AS heart_rate,
    last_value(stage IGNORE NULLS) OVER (PARTITION BY wearer_id ORDER BY bin_start DESC) AS sleep_stage,
    coalesce(walked, 0) AS step_count, coalesce(slept, 0) AS duration_minutes
FROM {{complete_grid}}
