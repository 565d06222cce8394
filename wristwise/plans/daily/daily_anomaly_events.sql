WITH days AS {{finite_days}}
SELECT record_id, anomaly_type, wearer_id, record_date, metric_value, value_text, severity FROM {{broken_rules}}
