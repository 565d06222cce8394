WITH days AS {{upsert_daily_revisions}}
SELECT wearer_id, n_days, avg_heart_rate, avg_steps, avg_sleep_hours, health_score FROM {{scored_wearers}}
