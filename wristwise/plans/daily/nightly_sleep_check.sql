SELECT wearer_id, (ts - INTERVAL 12 HOUR)::DATE AS night_date, count(*) AS n_segments, sum(asleep) AS sleep_minutes,
    sleep_minutes / 60 AS sleep_hours,
    CASE WHEN round(sleep_minutes, 6) < 180 THEN 'High' WHEN round(sleep_minutes, 6) > 720 THEN 'Medium'
        ELSE 'Normal' END AS severity
FROM {{sleep_segments}}
WHERE ts IS NOT NULL AND asleep IS NOT NULL
GROUP BY wearer_id, night_date
