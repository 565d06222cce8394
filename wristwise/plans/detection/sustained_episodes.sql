WITH runs AS (
    SELECT *, CASE WHEN heart_rate > 120 THEN 'high' WHEN heart_rate < 40 THEN 'low' END AS direction,
        row_number() OVER (PARTITION BY wearer_id ORDER BY ts, reading_id)
            - row_number() OVER (PARTITION BY wearer_id, direction ORDER BY ts, reading_id) AS run
    FROM {{heart_rates}}
    WHERE ts IS NOT NULL
)
SELECT wearer_id, first(reading_id ORDER BY ts, reading_id) AS first_reading_id, direction, min(ts) AS start_ts,
    list(ts ORDER BY ts)[10] AS alert_ts, max(ts) AS end_ts, count(*) AS n_readings,
    if(direction = 'high', max(heart_rate), min(heart_rate)) AS peak_heart_rate, avg(heart_rate) AS avg_heart_rate
FROM runs
WHERE direction IS NOT NULL
GROUP BY wearer_id, direction, run
HAVING count(*) >= 10
