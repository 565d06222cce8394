SELECT wearer_id, bin_start, heart_rate, (count(*) FILTER (n_readings > 0) OVER ten)::INT AS n_observed,
    if(heart_rate > 120, 'High heart_rate', 'Low heart_rate') AS anomaly_reason,
    if(heart_rate > 120, 'High', 'Medium') AS severity
FROM {{align_heart_rate}}
WINDOW ten AS (PARTITION BY wearer_id ORDER BY bin_start ROWS 9 PRECEDING)
QUALIFY count(*) OVER ten = 10 AND (min(heart_rate) OVER ten > 120 + 1e-9 OR max(heart_rate) OVER ten < 40 - 1e-9)
