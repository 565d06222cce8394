SELECT record_id, wearer_id, record_date,
    if(isfinite(heart_rate), heart_rate, NULL) AS heart_rate,
    if(isfinite(steps), steps, NULL) AS steps,
    if(isfinite(sleep_hours), sleep_hours, NULL) AS sleep_hours
FROM daily_metrics
