SELECT wearer_id,
    (row_number() OVER (PARTITION BY wearer_id ORDER BY round(abs(residual), 6) DESC, ts, reading_id))::INT
        AS deviation_rank,
    reading_id, ts, v AS heart_rate, residual
FROM {{line_residuals}}
WHERE data_type = 'heart_rate'
QUALIFY deviation_rank <= 5
