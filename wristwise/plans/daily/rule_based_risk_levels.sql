SELECT wearer_id, health_score, count(anomaly_type) AS n_events,
    CASE WHEN health_score >= 80 AND n_events = 0 THEN 'LOW' WHEN health_score >= 60 AND n_events <= 3 THEN 'MEDIUM'
        ELSE 'HIGH' END AS risk_level
FROM {{health_scores}} LEFT JOIN {{daily_anomaly_events}} USING (wearer_id)
GROUP BY wearer_id, health_score
