WITH halved AS (
    SELECT *,
        row_number() OVER (wearer ORDER BY record_date, record_id) <= greatest(count(*) OVER wearer // 2, 1) AS earlier
    FROM {{finite_days}}
    WHERE record_date IS NOT NULL
    WINDOW wearer AS (PARTITION BY wearer_id)
)
SELECT wearer_id, metric, avg(v) FILTER (earlier) AS earlier_mean, avg(v) FILTER (NOT earlier) AS later_mean,
    if(abs(later_mean - earlier_mean) >= 1e-9, later_mean - earlier_mean, 0) AS mean_change,
    CASE sign(mean_change) WHEN 1 THEN 'up' WHEN -1 THEN 'down' ELSE 'flat' END AS direction
FROM halved UNPIVOT INCLUDE NULLS (v FOR metric IN (heart_rate, steps, sleep_hours))
GROUP BY wearer_id, metric
