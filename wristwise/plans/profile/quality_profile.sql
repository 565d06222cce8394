SELECT wearer_id, data_type, count(*) AS n_rows,
    2 * count(*) - count(ts) - count(v) + if(data_type = 'sleep', count(*) - count(sleep_stage), 0) AS null_cells,
    100 * (1 - null_cells / (n_rows * if(data_type = 'sleep', 3, 2))) AS quality_pct,
    (epoch_us(max(ts)) - epoch_us(min(ts))) / 3.6e9 AS span_hours
FROM {{feeds}}
GROUP BY wearer_id, data_type
