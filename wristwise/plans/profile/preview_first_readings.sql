SELECT wearer_id, data_type, (row_number() OVER (series ORDER BY ts, reading_id))::INT AS row_no, reading_id, ts,
    v AS metric_value, count(*) OVER series AS total_rows
FROM {{feeds}}
WHERE ts IS NOT NULL
WINDOW series AS (PARTITION BY wearer_id, data_type)
QUALIFY row_no <= 10
