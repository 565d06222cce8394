SELECT wearer_id, time_bucket(INTERVAL 5 MINUTE, ts) AS bin_start, count(*) AS n_values,
    avg(heart_rate) AS avg_heart_rate, min(heart_rate) AS min_heart_rate, max(heart_rate) AS max_heart_rate
FROM {{heart_rates}}
WHERE ts IS NOT NULL AND heart_rate IS NOT NULL
GROUP BY ALL
