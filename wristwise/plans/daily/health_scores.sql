WITH days AS {{finite_days}}
SELECT wearer_id, n_days, list_count([avg_heart_rate, avg_steps, avg_sleep_hours])::INT AS n_metrics,
    hr_score, step_score, sleep_score, health_score
FROM {{scored_wearers}}
