SELECT wearer_id, data_type, count(*) AS n_readings, min(ts) AS first_ts, start_value, slope_per_hour,
    avg(abs(residual)) AS mae, sqrt(avg(residual ^ 2)) AS rmse
FROM {{line_residuals}}
GROUP BY ALL
