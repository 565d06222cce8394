WITH binned AS (
    SELECT *,
        least(9, floor(10 * (v - min(v) OVER series) / nullif(max(v) OVER series - min(v) OVER series, 0) + 1e-9))
            AS bin
    FROM {{feeds}}
    WHERE v IS NOT NULL AND data_type <> 'sleep'
    WINDOW series AS (PARTITION BY wearer_id, data_type)
), shared AS (
    SELECT *,
        count(*) OVER (PARTITION BY wearer_id, data_type, bin) / count(*) OVER (PARTITION BY wearer_id, data_type) AS p
    FROM binned
)
SELECT wearer_id, data_type, count(*) AS n_values, var_samp(v) AS var_value, max(v) - min(v) AS range_value,
    CASE WHEN n_values >= 3 THEN if(range_value = 0, 0, skewness(v)) END AS skew_value,
    CASE WHEN n_values >= 4 THEN if(range_value = 0, 0, kurtosis(v)) END AS kurt_value,
    if(range_value = 0, 0, -avg(ln(p + 1e-10))) AS entropy_value
FROM shared
GROUP BY wearer_id, data_type
