SELECT wearer_id, data_type, feature, count(*) AS n_windows, max(x) - min(x) AS extent,
    var_samp(x) AS feature_variance, avg(x) AS feature_mean
FROM (UNPIVOT {{window_features_basic}} ON COLUMNS('_values?$') INTO NAME feature VALUE x)
GROUP BY ALL
