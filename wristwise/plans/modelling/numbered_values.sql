SELECT *, row_number() OVER (PARTITION BY wearer_id, data_type ORDER BY ts, reading_id) - 1 AS i
FROM {{feeds}}
WHERE ts IS NOT NULL AND v IS NOT NULL
