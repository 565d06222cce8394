SELECT *, 100 * anomalies_detected / total_records AS anomaly_pct,
    100 * sum(anomalies_detected) OVER wearer / sum(total_records) OVER wearer AS detection_rate_pct
FROM (
    SELECT wearer_id, data_type, count(*) AS total_records, count(*) FILTER (threshold_anomaly) AS anomalies_detected
    FROM {{threshold_detection}}
    GROUP BY ALL
)
WINDOW wearer AS (PARTITION BY wearer_id)
