WITH bins AS (
    SELECT wearer_id, 60 AS step, bin_start, avg(v) FILTER (data_type = 'heart_rate') AS v,
        sum(v) FILTER (data_type = 'steps' AND v > 0) AS walked, sum(v) FILTER (data_type = 'sleep' AND v > 0) AS slept,
        first(sleep_stage ORDER BY votes DESC, sleep_stage) AS sleep_stage
    FROM (
        SELECT *, date_trunc('hour', ts) AS bin_start,
            count(sleep_stage) OVER (PARTITION BY wearer_id, bin_start, sleep_stage) AS votes
        FROM {{feeds}}
        WHERE ts IS NOT NULL
    )
    GROUP BY wearer_id, bin_start
)
SELECT wearer_id, bin_start, v AS heart_rate, coalesce(walked, 0)::BIGINT AS step_count,
    coalesce(slept, 0) AS duration_minutes, sleep_stage
FROM {{complete_grid}}
