-- Cleans the rows of `cells` (wearer_id, metric, ts, reading_id, v), which the using statement defines.
WITH numbered AS (
    SELECT * REPLACE (if(v < 0 AND metric IN ('step_count', 'duration_minutes'), 0, v) AS v),
        row_number() OVER (PARTITION BY wearer_id, metric ORDER BY ts, reading_id) AS i
    FROM cells
    WHERE ts IS NOT NULL
), anchored AS (
    SELECT *,
        last_value(v IGNORE NULLS) OVER back AS v0, max(i) FILTER (v IS NOT NULL) OVER back + 5 AS held,
        last_value(v IGNORE NULLS) OVER ahead AS v1, min(i) FILTER (v IS NOT NULL) OVER ahead AS i1,
        median(v) OVER (PARTITION BY wearer_id, metric) AS middle
    FROM numbered
    WINDOW back AS (PARTITION BY wearer_id, metric ORDER BY i),
        ahead AS (PARTITION BY wearer_id, metric ORDER BY i DESC)
), completed AS (
    SELECT *, CASE
        WHEN v IS NOT NULL OR metric = 'skin_temp' THEN v
        WHEN metric = 'duration_minutes' THEN middle
        WHEN i <= held OR v1 IS NULL THEN v0
        ELSE v0 + (v1 - v0) * (i - held) / (i1 - held)
    END AS filled
    FROM anchored
)
SELECT *, coalesce(filled < q1 - 1.5 * (q3 - q1) - 1e-9 OR filled > q3 + 1.5 * (q3 - q1) + 1e-9, false) AS is_outlier
FROM completed
JOIN (
    SELECT wearer_id, metric, quantile_cont(filled, 0.25) AS q1, quantile_cont(filled, 0.75) AS q3
    FROM completed
    GROUP BY ALL
) USING (wearer_id, metric)
