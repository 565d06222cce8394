SELECT wearer_id, data_type, count(*) AS n_values, avg(x) AS mean_value, stddev_samp(x) AS std_value,
    min(x) AS min_value, quantile_cont(x, 0.25) AS q1, median(x) AS median_value, quantile_cont(x, 0.75) AS q3,
    max(x) AS max_value
FROM (SELECT *, if(data_type = 'sleep', v / 60, v) AS x FROM {{feeds}} WHERE v IS NOT NULL)
GROUP BY ALL
