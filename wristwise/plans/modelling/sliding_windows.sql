SELECT wearer_id, data_type, window_id, arg_min(reading_id, i) AS first_reading_id,
    arg_max(reading_id, i) AS last_reading_id, min(ts) AS start_ts, max(ts) AS end_ts, (60 - count(v))::INT AS n_missing
FROM (
    SELECT *, unnest([i // 30 - 1, i // 30]) AS window_id
    FROM (
        SELECT *, row_number() OVER (PARTITION BY wearer_id, data_type ORDER BY ts, reading_id) - 1 AS i
        FROM {{feeds}}
        WHERE ts IS NOT NULL
    )
)
GROUP BY ALL
HAVING count(*) = 60
