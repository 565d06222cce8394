SELECT wearer_id, n_readings AS original_rows, cadence AS original_frequency,
    coalesce(target_frequency, '1min') AS target_frequency, coalesce(fill_method, 'interpolate') AS fill_method,
    n_kept IS NOT NULL AS success, coalesce(n_kept, 0) AS resampled_rows, coalesce(n_filled, 0) AS gaps_filled
FROM {{detect_cadence}}
LEFT JOIN wearer_settings USING (wearer_id)
LEFT JOIN (
    SELECT wearer_id, count(*) FILTER (kept) AS n_kept,
        count(*) FILTER (is_gap) - count(*) FILTER (kept AND heart_rate IS NULL) AS n_filled
    FROM {{personal_grid}}
    GROUP BY ALL
) USING (wearer_id)
WHERE data_type = 'heart_rate'
