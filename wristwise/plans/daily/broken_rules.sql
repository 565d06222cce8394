-- One row per rule that a row of `days`, which the using statement defines, breaks.
SELECT *, 1 AS rule_no, if(heart_rate > 100, 'High', 'Low') || ' Heart Rate' AS anomaly_type,
    heart_rate AS metric_value,
    round_even(heart_rate, 0)::BIGINT || ' BPM' AS value_text,
    if(abs(heart_rate - 72) > 30, 'high', 'medium') AS severity
FROM days
WHERE heart_rate NOT BETWEEN 50 AND 100
UNION ALL
SELECT *, 2, 'Low Activity', steps, round_even(steps, 0)::BIGINT || ' steps', 'medium' FROM days WHERE steps < 3000
UNION ALL
SELECT *, 3, if(sleep_hours < 5, 'Sleep Deficit', 'Excessive Sleep'), sleep_hours,
    printf('%.1f hours', round_even(sleep_hours * 10, 0) / 10), 'medium'
FROM days
WHERE sleep_hours NOT BETWEEN 5 AND 10
