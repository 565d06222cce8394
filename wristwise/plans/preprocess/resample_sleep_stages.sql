WITH bins AS (
    SELECT wearer_id, 60 AS step, bin_start, sum(clipped) AS total,
        first(sleep_stage ORDER BY votes DESC, sleep_stage) AS v
    FROM (
        SELECT *, date_trunc('hour', ts) AS bin_start,
            count(sleep_stage) OVER (PARTITION BY wearer_id, bin_start, sleep_stage) AS votes
        FROM {{sleep_segments}}
        WHERE ts IS NOT NULL
    )
    GROUP BY ALL
)
SELECT wearer_id, bin_start, coalesce(total, 0) AS duration_minutes, coalesce(v0, v1) AS sleep_stage,
    v IS NULL AND sleep_stage IS NOT NULL AS stage_filled
FROM {{complete_grid}}
