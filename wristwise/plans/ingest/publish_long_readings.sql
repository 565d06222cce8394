SELECT data_type, ts::DATE AS reading_date, count(*) AS n_rows, count(DISTINCT wearer_id) AS n_wearers,
    count(v) AS n_values, sum(v) AS value_sum
FROM {{feeds}}
WHERE ts IS NOT NULL
GROUP BY ALL
