WITH days AS {{finite_revisions}}
SELECT revision_id, anomaly_type, wearer_id, record_date, metric_value, severity FROM {{broken_rules}}
