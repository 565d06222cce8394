WITH fenced AS (
    SELECT *, quantile_cont(v, 0.25) OVER series AS q1, quantile_cont(v, 0.75) OVER series AS q3,
        q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM {{finite_days}} UNPIVOT (v FOR metric IN (heart_rate, steps, sleep_hours))
    WINDOW series AS (PARTITION BY wearer_id, metric)
)
SELECT wearer_id, metric, count(*) AS n_values, q1, q3, lower_fence, upper_fence,
    count(*) FILTER (v < lower_fence - 1e-9 OR v > upper_fence + 1e-9) AS n_outliers
FROM fenced
GROUP BY ALL
