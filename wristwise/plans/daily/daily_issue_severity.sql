WITH days AS {{finite_days}}
SELECT record_id, wearer_id, record_date,
    CASE WHEN heart_rate > 110 OR heart_rate < 45 THEN 'high' WHEN line IS NOT NULL THEN 'medium' ELSE 'low' END
        AS severity,
    coalesce(line, '') AS issues
FROM days LEFT JOIN (
    SELECT record_id,
        string_agg(anomaly_type || ': ' || replace(value_text, 'hours', 'hrs'), ' | ' ORDER BY rule_no) AS line
    FROM {{broken_rules}}
    GROUP BY ALL
) USING (record_id)
