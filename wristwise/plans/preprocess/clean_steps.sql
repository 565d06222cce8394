WITH cells AS (SELECT *, 'step_count' AS metric, step_count::DOUBLE AS v FROM {{step_counts}})
SELECT reading_id, wearer_id, ts, filled AS step_count, coalesce(step_count < 0, false) AS was_clipped,
    v IS NULL AS was_filled, is_outlier
FROM {{filled_and_flagged}}
WHERE filled IS NOT NULL
