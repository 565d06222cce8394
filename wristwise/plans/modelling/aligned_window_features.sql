WITH bins AS (
    SELECT wearer_id, 1 AS step, date_trunc('minute', ts) AS bin_start, avg(heart_rate) AS v
    FROM {{heart_rates}}
    WHERE ts IS NOT NULL AND heart_rate IS NOT NULL
    GROUP BY ALL
), numbered AS (
    SELECT *, coalesce(v, v0 + (v1 - v0) * progress) AS x,
        row_number() OVER (PARTITION BY wearer_id ORDER BY bin_start) - 1 AS i
    FROM {{complete_grid}}
)
SELECT wearer_id, window_id, min(bin_start) AS start_ts, count(v)::INT AS n_observed, avg(x) AS mean_value,
    median(x) AS median_value, stddev_pop(x) AS std_value, min(x) AS min_value, max(x) AS max_value
FROM (SELECT *, unnest([i // 30 - 1, i // 30]) AS window_id FROM numbered)
GROUP BY ALL
HAVING count(*) = 60
