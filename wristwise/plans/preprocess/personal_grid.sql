-- Every bin at the wearer's own frequency, filled by the wearer's own method, before any is dropped.
WITH bins AS (
    SELECT wearer_id, step, time_bucket(to_minutes(step), ts) AS bin_start, avg(heart_rate) AS v
    FROM (
        SELECT *, CASE coalesce(target_frequency, '1min')
            WHEN '1min' THEN 1 WHEN '5min' THEN 5 WHEN '15min' THEN 15 WHEN '30min' THEN 30 WHEN '1hour' THEN 60
        END AS step
        FROM {{heart_rates}} LEFT JOIN wearer_settings USING (wearer_id)
    )
    WHERE ts IS NOT NULL AND step IS NOT NULL
    GROUP BY ALL
)
SELECT wearer_id, bin_start, v IS NULL AS is_gap, v IS NOT NULL OR fill_method IS DISTINCT FROM 'drop' AS kept,
    coalesce(v, CASE coalesce(fill_method, 'interpolate')
        WHEN 'interpolate' THEN coalesce(v0 + (v1 - v0) * progress, v0, v1)
        WHEN 'forward_fill' THEN v0
        WHEN 'backward_fill' THEN v1
        WHEN 'zero' THEN 0
    END) AS heart_rate
FROM {{complete_grid}} LEFT JOIN wearer_settings USING (wearer_id)
