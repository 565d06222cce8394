SELECT wearer_id, data_type, window_id, coalesce(skew_value, median(skew_value) OVER series, 0) AS skew_value,
    coalesce(kurt_value, median(kurt_value) OVER series, 0) AS kurt_value, range_value = 0 AS was_imputed
FROM {{window_features_shape}}
WINDOW series AS (PARTITION BY wearer_id, data_type)
