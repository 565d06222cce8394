SELECT record_id, wearer_id, record_date,
    if(count(heart_rate) OVER seven = 7, avg(heart_rate) OVER seven, NULL) AS heart_rate_avg7,
    CASE WHEN steps < 5000 THEN 'low' WHEN steps < 8000 THEN 'mid' WHEN steps IS NOT NULL THEN 'good' END AS step_band,
    coalesce(steps >= 10000, false) AS goal_met
FROM {{finite_days}}
WHERE record_date IS NOT NULL
WINDOW seven AS (PARTITION BY wearer_id ORDER BY record_date, record_id ROWS 6 PRECEDING)
