SELECT wearer_id, bin_start, heart_rate, is_gap FROM {{personal_grid}} WHERE kept
