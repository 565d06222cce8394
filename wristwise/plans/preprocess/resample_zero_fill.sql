WITH grid AS (SELECT 30 AS step), bins AS {{mixed_bins}}
SELECT wearer_id, bin_start, coalesce(v, 0) AS heart_rate, coalesce(temperature, 0) AS skin_temp,
    coalesce(walked, 0) AS step_count, coalesce(slept, 0) AS duration_minutes, stage AS sleep_stage, note
FROM {{complete_grid}}
