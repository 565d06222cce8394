WITH ruled AS (
    SELECT *, min_threshold AS low, max_threshold AS high, sustained_rows AS n
    FROM {{feeds}} LEFT JOIN metric_rules USING (data_type)
)
SELECT data_type, reading_id, wearer_id, ts, v AS metric_value, threshold_anomaly, anomaly_reason, severity
FROM {{judged_by_limits}}
