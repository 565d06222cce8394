WITH bins AS (
    SELECT wearer_id, 5 AS step, time_bucket(INTERVAL 5 MINUTE, ts) AS bin_start, avg(heart_rate) AS v,
        count(heart_rate) AS n
    FROM {{heart_rates}}
    WHERE ts IS NOT NULL
    GROUP BY ALL
)
SELECT wearer_id, bin_start, coalesce(n, 0) AS n_values, v0 AS heart_rate FROM {{complete_grid}}
