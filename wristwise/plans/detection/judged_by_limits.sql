-- Judges `ruled` (wearer_id, metric_name, ts, reading_id, v, low, high, n), which the using statement defines.
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY wearer_id, data_type ORDER BY ts, reading_id) AS i
    FROM ruled
    WHERE ts IS NOT NULL
), runs AS (
    SELECT *, i - max(if(v < low, 0, i)) OVER back >= greatest(n, 1) AS is_low,
        i - max(if(v > high, 0, i)) OVER back >= greatest(n, 1) AS is_high
    FROM numbered
    WINDOW back AS (PARTITION BY wearer_id, data_type ORDER BY i)
)
SELECT *, is_low OR is_high AS threshold_anomaly,
    CASE
        WHEN is_low THEN if(n > 0, 'Low ', 'Insufficient ') || metric_name
        WHEN is_high THEN if(n > 0, 'High ', 'Excessive ') || metric_name
        ELSE ''
    END AS anomaly_reason,
    CASE WHEN NOT threshold_anomaly THEN 'Normal' WHEN is_low = (n > 0) THEN 'Medium' ELSE 'High' END AS severity
FROM runs
