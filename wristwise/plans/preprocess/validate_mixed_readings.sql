WITH cells AS (
    SELECT wearer_id, ts, reading_id, sleep_stage, note,
        unnest(['heart_rate', 'step_count', 'duration_minutes', 'skin_temp']) AS metric,
        unnest([heart_rate, step_count, duration_minutes, skin_temp]) AS v
    FROM {{mixed_rows}}
), wide AS (
    SELECT reading_id, wearer_id, ts, sleep_stage AS stage, note, count(filled) AS n_numbers,
        map_from_entries(list((metric, filled))) AS number, map_from_entries(list((metric, is_outlier))) AS flag
    FROM {{filled_and_flagged}}
    GROUP BY ALL
)
SELECT reading_id, wearer_id, ts, number['heart_rate'] AS heart_rate, number['step_count'] AS step_count,
    last_value(stage IGNORE NULLS) OVER (PARTITION BY wearer_id ORDER BY ts, reading_id) AS sleep_stage,
    number['duration_minutes'] AS duration_minutes, number['skin_temp'] AS skin_temp, note,
    flag['heart_rate'] AS heart_rate_outlier, flag['step_count'] AS step_count_outlier,
    flag['duration_minutes'] AS duration_minutes_outlier, flag['skin_temp'] AS skin_temp_outlier
FROM wide
QUALIFY n_numbers > 0 OR sleep_stage IS NOT NULL OR note IS NOT NULL
