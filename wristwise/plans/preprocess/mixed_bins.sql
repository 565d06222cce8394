-- The all-metric rows in bins of `grid.step` minutes, which the using statement defines; v is the heart rate.
SELECT wearer_id, step, bin_start, avg(heart_rate) AS v, avg(skin_temp) AS temperature,
    sum(step_count)::BIGINT AS walked, sum(duration_minutes) AS slept,
    first(sleep_stage ORDER BY votes DESC, sleep_stage) AS stage,
    first(note ORDER BY ts, reading_id) FILTER (note IS NOT NULL) AS note
FROM (
    SELECT *, time_bucket(to_minutes(step), ts) AS bin_start,
        count(sleep_stage) OVER (PARTITION BY wearer_id, bin_start, sleep_stage) AS votes
    FROM (SELECT *, (SELECT step FROM grid) AS step FROM {{mixed_rows}} WHERE ts IS NOT NULL)
)
GROUP BY ALL
