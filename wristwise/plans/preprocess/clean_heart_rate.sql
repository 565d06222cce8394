WITH cells AS (SELECT wearer_id, 'heart_rate' AS metric, ts, reading_id, heart_rate AS v FROM {{heart_rates}})
SELECT reading_id, wearer_id, ts, filled AS heart_rate, v IS NULL AS was_filled, is_outlier
FROM {{filled_and_flagged}}
WHERE filled IS NOT NULL
