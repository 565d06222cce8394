SELECT wearer_id, data_type, feature, n_windows, n_windows > 1 AND extent <= 1e-9 AS is_constant FROM {{feature_spread}}
