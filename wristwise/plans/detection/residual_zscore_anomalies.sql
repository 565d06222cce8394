SELECT reading_id, wearer_id, ts, v AS heart_rate, predicted, residual,
    abs(residual - avg(residual) OVER wearer) / stddev_samp(residual) OVER wearer AS anomaly_score
FROM {{line_residuals}}
WHERE data_type = 'heart_rate'
WINDOW wearer AS (PARTITION BY wearer_id)
QUALIFY abs(residual - avg(residual) OVER wearer) > 3 * stddev_samp(residual) OVER wearer + 1e-9
