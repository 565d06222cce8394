WITH limits AS (
    SELECT unnest([20, 30, 40, 50, 60, 100, 120, 140, 160, 180]) AS limit_bpm
), numbered AS (
    SELECT *,
        row_number() OVER (PARTITION BY wearer_id ORDER BY ts, reading_id) AS i FROM {{heart_rates}} WHERE ts IS NOT NULL
), runs AS (
    SELECT wearer_id, limit_bpm, i - max(if(if(limit_bpm < 100, heart_rate < limit_bpm, heart_rate > limit_bpm), 0, i))
        OVER (PARTITION BY wearer_id, limit_bpm ORDER BY i) AS run
    FROM (SELECT *, unnest((SELECT list(limit_bpm) FROM limits)) AS limit_bpm FROM numbered)
)
SELECT if(limit_bpm < 100, 'low', 'high') AS direction, limit_bpm, sustained_rows,
    count(*) FILTER (run >= greatest(sustained_rows, 1)) AS n_flagged,
    count(DISTINCT wearer_id) FILTER (run >= greatest(sustained_rows, 1)) AS n_wearers
FROM (SELECT *, unnest([0, 5, 10, 20, 30]) AS sustained_rows FROM limits) LEFT JOIN runs USING (limit_bpm)
GROUP BY ALL
