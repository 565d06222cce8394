WITH judged AS (
    SELECT wearer_id, reading_id IN (SELECT reading_id FROM {{stream_sustained_alerts}}) AS threshold_anomaly,
        residual_anomaly, quantile_cont(heart_rate, 0.25) OVER wearer AS q1,
        quantile_cont(heart_rate, 0.75) OVER wearer AS q3,
        coalesce(greatest(q1 - heart_rate, heart_rate - q3) > 1.5 * (q3 - q1) + 1e-9, false) AS iqr_outlier
    FROM {{heart_rates}} JOIN {{rolling_residual_anomalies}} USING (reading_id, wearer_id)
    WINDOW wearer AS (PARTITION BY wearer_id)
)
SELECT threshold_anomaly, residual_anomaly, iqr_outlier, count(*) AS n_readings, count(DISTINCT wearer_id) AS n_wearers,
    100 * count(*) / sum(count(*)) OVER () AS share_pct
FROM judged
GROUP BY threshold_anomaly, residual_anomaly, iqr_outlier
