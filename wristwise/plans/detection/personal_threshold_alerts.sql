WITH ruled AS (
    SELECT *, 'heart_rate' AS data_type, 'heart_rate' AS metric_name, heart_rate AS v,
        coalesce(hr_min, 40) AS low, coalesce(hr_max, 120) AS high, coalesce(sustained_rows, 10) AS n
    FROM {{heart_rates}} LEFT JOIN wearer_settings USING (wearer_id)
)
SELECT reading_id, wearer_id, ts, heart_rate, anomaly_reason, severity FROM {{judged_by_limits}} WHERE threshold_anomaly
