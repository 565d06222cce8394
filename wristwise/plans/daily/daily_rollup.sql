SELECT wearer_id, ts::DATE AS record_date, avg(heart_rate) AS heart_rate, sum(clipped)::DOUBLE AS steps,
    sum(asleep) / 60 AS sleep_hours, count(*) AS n_readings
FROM (
    SELECT wearer_id, ts, heart_rate FROM {{heart_rates}}
    UNION ALL BY NAME
    SELECT wearer_id, ts, clipped FROM {{step_counts}}
    UNION ALL BY NAME
    SELECT wearer_id, ts, asleep FROM {{sleep_segments}}
)
WHERE ts IS NOT NULL
GROUP BY ALL
