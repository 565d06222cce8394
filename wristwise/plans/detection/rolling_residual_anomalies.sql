SELECT *,
    coalesce(abs(residual) > 3 * stddev_samp(residual) OVER (PARTITION BY wearer_id) + 1e-9, false) AS residual_anomaly
FROM (
    SELECT reading_id, wearer_id, ts,
        if(count(heart_rate) OVER ten = 10, avg(heart_rate) OVER ten, NULL) AS rolling_mean,
        heart_rate - rolling_mean AS residual
    FROM {{heart_rates}}
    WHERE ts IS NOT NULL
    WINDOW ten AS (PARTITION BY wearer_id ORDER BY ts, reading_id ROWS 9 PRECEDING)
)
