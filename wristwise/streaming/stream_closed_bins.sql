WITH arrivals AS (
    SELECT wearer_id, 'heart_rate' AS data_type, reading_id, ts, received_at, heart_rate AS raw FROM heart_rate_readings
    UNION
    SELECT wearer_id, 'steps', reading_id, ts, received_at, step_count::DOUBLE FROM step_readings
    UNION
    SELECT wearer_id, 'sleep', reading_id, ts, received_at, duration_minutes FROM sleep_readings
), judged AS (
    SELECT *, received_at > ts + INTERVAL 2 HOUR AS is_late, received_at < ts - INTERVAL 1 HOUR AS is_early,
        NOT is_late AND NOT is_early AS is_timely, if(is_timely AND isfinite(raw), raw, NULL) AS v
    FROM arrivals
    WHERE ts IS NOT NULL
)
SELECT wearer_id, data_type, date_trunc('minute', ts) AS bin_start,
    count(*) FILTER (is_timely) AS n_timely, count(*) FILTER (is_late) AS n_late, count(*) FILTER (is_early) AS n_early,
    if(data_type = 'heart_rate', avg(v), coalesce(sum(if(v < 0, 0, v)), 0)) AS metric_value,
    coalesce(bool_or(v < valid_min OR v > valid_max), false) AS out_of_range
FROM judged LEFT JOIN metric_rules USING (data_type)
WHERE date_trunc('minute', ts) + INTERVAL 181 MINUTE <= (SELECT max(ts) FROM judged WHERE is_timely)
GROUP BY wearer_id, data_type, bin_start
