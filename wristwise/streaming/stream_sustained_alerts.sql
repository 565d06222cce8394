SELECT reading_id, wearer_id, ts, heart_rate,
    if(heart_rate > 120, 'High heart_rate', 'Low heart_rate') AS anomaly_reason,
    if(heart_rate > 120, 'High', 'Medium') AS severity
FROM {{heart_rates}}
WHERE ts IS NOT NULL
WINDOW ten AS (PARTITION BY wearer_id ORDER BY ts, reading_id ROWS 9 PRECEDING)
QUALIFY count(heart_rate) OVER ten = 10 AND (min(heart_rate) OVER ten > 120 OR max(heart_rate) OVER ten < 40)
