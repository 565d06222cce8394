WITH found AS (
    SELECT wearer_id, count(*) AS original_rows, count(*) - count(ts) AS bad_timestamps,
        count(*) FILTER (step_count < 0) AS negative_steps,
        count(*) FILTER (duration_minutes < 0) AS negative_durations,
        7 * count(*) - count(ts) - count(heart_rate) - count(step_count) - count(sleep_stage)
            - count(duration_minutes) - count(skin_temp) - count(note) AS missing_values
    FROM {{mixed_rows}}
    GROUP BY ALL
), kept AS (
    SELECT wearer_id, count(*) AS n,
        sum(heart_rate_outlier::INT + step_count_outlier::INT + duration_minutes_outlier::INT + skin_temp_outlier::INT)
            AS flags
    FROM {{validate_mixed_readings}}
    GROUP BY ALL
)
SELECT found.*, coalesce(flags, 0)::BIGINT AS outliers_flagged,
    original_rows - bad_timestamps - coalesce(n, 0) AS rows_removed, coalesce(n, 0) AS final_rows
FROM found LEFT JOIN kept USING (wearer_id)
