-- Every value with its series' least-squares line and its residual from it.
WITH placed AS (
    SELECT *, (epoch_us(ts) - min(epoch_us(ts)) OVER series) / 3.6e9 AS x
    FROM {{numbered_values}}
    WINDOW series AS (PARTITION BY wearer_id, data_type)
), lines AS (
    SELECT wearer_id, data_type, regr_intercept(v, x) AS start_value, regr_slope(v, x) AS slope_per_hour
    FROM placed
    GROUP BY ALL
    HAVING max(x) > 0
)
SELECT *, start_value + slope_per_hour * x AS predicted, v - predicted AS residual
FROM placed JOIN lines USING (wearer_id, data_type)
