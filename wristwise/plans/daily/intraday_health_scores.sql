SELECT wearer_id, n_days, avg_heart_rate, avg_steps, avg_sleep_hours, health_score, stored_score,
    health_score - stored_score AS score_gap
FROM (WITH days AS {{daily_rollup}} SELECT * FROM {{scored_wearers}})
LEFT JOIN (SELECT wearer_id, health_score AS stored_score FROM {{health_scores}}) USING (wearer_id)
