WITH history AS (
    SELECT DISTINCT wearer_id, ts FROM {{heart_rates}} WHERE ts IS NOT NULL AND heart_rate IS NOT NULL
), moments AS (
    SELECT *, false AS is_future FROM history
    UNION ALL
    SELECT wearer_id, max(ts) + to_minutes(unnest(generate_series(1, 100))), true FROM history GROUP BY wearer_id
), lines AS (
    SELECT *, 1.96 * rmse * sqrt(n_readings / nullif(n_readings - 2, 0)) AS width
    FROM {{linear_trend_fit}}
    WHERE data_type = 'heart_rate'
)
SELECT wearer_id, ts, is_future, start_value + slope_per_hour * (epoch_us(ts) - epoch_us(first_ts)) / 3.6e9 AS yhat,
    yhat - width AS yhat_lower, yhat + width AS yhat_upper
FROM moments JOIN lines USING (wearer_id)
