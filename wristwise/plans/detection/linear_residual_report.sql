WITH judged AS (
    SELECT wearer_id, abs(residual) AS size, count(*) OVER wearer AS n_readings,
        stddev_samp(residual) OVER wearer AS residual_std, 3 * residual_std AS threshold,
        1.96 * sqrt(sum(residual ^ 2) OVER wearer / nullif(n_readings - 2, 0)) AS band_width,
        size > least(threshold, band_width) + 1e-9 AS strays
    FROM {{line_residuals}}
    WHERE data_type = 'heart_rate'
    WINDOW wearer AS (PARTITION BY wearer_id)
)
SELECT wearer_id, n_readings, residual_std, threshold, band_width, count(*) FILTER (strays) AS n_anomalies,
    count(*) FILTER (strays AND size > 2 * threshold) AS n_high,
    count(*) FILTER (strays AND size <= 2 * threshold) AS n_medium,
    100 * avg(strays::INT) AS anomaly_pct
FROM judged
GROUP BY ALL
