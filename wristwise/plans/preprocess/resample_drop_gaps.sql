WITH grid AS (SELECT 60 AS step)
SELECT wearer_id, bin_start, v AS heart_rate, temperature AS skin_temp, coalesce(walked, 0) AS step_count,
    coalesce(slept, 0) AS duration_minutes, stage AS sleep_stage
FROM {{mixed_bins}}
WHERE v IS NOT NULL AND temperature IS NOT NULL AND stage IS NOT NULL
