SELECT wearer_id, data_type, window_id, sum(v) AS sum_value, median(v) AS median_value, avg(v) AS mean_value,
    count(*)::INT AS n_values, stddev_pop(v) AS std_value, var_pop(v ORDER BY v) AS var_value,
    sqrt(avg(v * v)) AS rms_value, max(v) AS max_value, max(abs(v)) AS abs_max_value, min(v) AS min_value
FROM (SELECT *, unnest([i // 30 - 1, i // 30]) AS window_id FROM {{numbered_values}})
GROUP BY ALL
HAVING count(*) = 60
