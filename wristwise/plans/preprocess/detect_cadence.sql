WITH gaps AS (
    SELECT wearer_id, data_type,
        epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY wearer_id, data_type ORDER BY ts) AS gap
    FROM {{feeds}}
    WHERE ts IS NOT NULL
), usual AS (
    SELECT wearer_id, data_type, sum(n)::BIGINT AS n_readings, first(gap ORDER BY gap IS NULL, n DESC, gap) AS gap
    FROM (SELECT *, count(*) AS n FROM gaps GROUP BY ALL)
    GROUP BY wearer_id, data_type
)
SELECT wearer_id, data_type, n_readings, gap / 1e6 AS gap_seconds, CASE
    WHEN gap IS NULL THEN 'insufficient_data'
    WHEN gap_seconds < 60 THEN 'sub_minute'
    WHEN gap_seconds IN (60, 300, 900, 1800) THEN gap // 60000000 || 'min'
    WHEN gap_seconds = 3600 THEN '1hour'
    ELSE printf('%.1fmin', round_even(gap / 6e6, 0) / 10)
END AS cadence
FROM usual
