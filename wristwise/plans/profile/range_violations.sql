SELECT wearer_id, data_type, count(*) AS n_values, count(*) FILTER (v < valid_min) AS n_below,
    count(*) FILTER (v > valid_max) AS n_above, 100 * (n_below + n_above) / n_values AS violation_pct
FROM {{feeds}} JOIN metric_rules USING (data_type)
WHERE v IS NOT NULL
GROUP BY wearer_id, data_type
