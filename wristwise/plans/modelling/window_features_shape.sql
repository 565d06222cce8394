WITH binned AS (
    SELECT *, v - avg(v) OVER w AS d,
        least(9, floor(10 * (v - min(v) OVER w) / nullif(max(v) OVER w - min(v) OVER w, 0) + 1e-9)) AS bin
    FROM (SELECT *, unnest([i // 15 - 1, i // 15]) AS window_id FROM {{numbered_values}})
    WINDOW w AS (PARTITION BY wearer_id, data_type, window_id)
)
SELECT wearer_id, data_type, window_id, avg(v) AS mean_value, stddev_pop(v) AS std_value, median(v) AS median_value,
    min(v) AS min_value, max(v) AS max_value, max(v) - min(v) AS range_value,
    if(range_value = 0, NULL, avg(d ^ 3) / avg(d ^ 2) ^ 1.5) AS skew_value,
    if(range_value = 0, NULL, avg(d ^ 4) / avg(d ^ 2) ^ 2 - 3) AS kurt_value,
    if(range_value = 0, 0, -avg(ln(p + 1e-10))) AS entropy_value
FROM (SELECT *, count(*) OVER (PARTITION BY wearer_id, data_type, window_id, bin) / 30 AS p FROM binned)
GROUP BY wearer_id, data_type, window_id
HAVING count(*) = 30
