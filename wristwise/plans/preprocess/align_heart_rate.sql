WITH bins AS (
    SELECT wearer_id, 1 AS step, date_trunc('minute', ts) AS bin_start, avg(heart_rate) AS v, count(*) AS n,
        bool_or(is_outlier) AS flagged
    FROM {{clean_heart_rate}}
    GROUP BY ALL
)
SELECT wearer_id, bin_start, coalesce(n, 0) AS n_readings, coalesce(v, v0 + (v1 - v0) * progress) AS heart_rate,
    coalesce(flagged, false) AS has_outlier
FROM {{complete_grid}}
