-- Scores the rows of `days` (wearer_id, heart_rate, steps, sleep_hours), which the using statement defines.
SELECT wearer_id, count(*) AS n_days, avg(heart_rate) AS avg_heart_rate, avg(steps) AS avg_steps,
    avg(sleep_hours) AS avg_sleep_hours,
    if(avg_heart_rate IS NULL, 0, greatest(0, 100 - 2 * abs(72 - avg_heart_rate))) AS hr_score,
    if(avg_steps IS NULL, 100, least(100, avg_steps / 100)) AS step_score,
    if(avg_sleep_hours IS NULL, 100, least(100, 12.5 * avg_sleep_hours)) AS sleep_score,
    round_even(round((hr_score + step_score + sleep_score) / 3, 6), 0)::INT AS health_score
FROM days
GROUP BY wearer_id
