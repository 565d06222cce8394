WITH bins AS (
    SELECT wearer_id, 15 AS step, time_bucket(INTERVAL 15 MINUTE, ts) AS bin_start, sum(clipped) AS v, count(*) AS n
    FROM {{step_counts}}
    WHERE ts IS NOT NULL
    GROUP BY ALL
)
SELECT wearer_id, bin_start, coalesce(n, 0) AS n_readings, coalesce(v, 0)::BIGINT AS step_count FROM {{complete_grid}}
