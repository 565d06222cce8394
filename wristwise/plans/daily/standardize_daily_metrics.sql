WITH filled AS (
    SELECT record_id, wearer_id, coalesce(heart_rate, avg(heart_rate) OVER own) AS heart_rate,
        coalesce(steps, avg(steps) OVER own) AS steps, coalesce(sleep_hours, avg(sleep_hours) OVER own) AS sleep_hours
    FROM {{finite_days}}
    WINDOW own AS (PARTITION BY wearer_id)
)
SELECT *,
    if(stddev_pop(heart_rate) OVER w >= 1e-9,
        (heart_rate - avg(heart_rate) OVER w) / stddev_pop(heart_rate) OVER w, 0) AS z_heart_rate,
    if(stddev_pop(steps) OVER w >= 1e-9, (steps - avg(steps) OVER w) / stddev_pop(steps) OVER w, 0) AS z_steps,
    if(stddev_pop(sleep_hours) OVER w >= 1e-9,
        (sleep_hours - avg(sleep_hours) OVER w) / stddev_pop(sleep_hours) OVER w, 0) AS z_sleep_hours
FROM filled
WINDOW w AS (PARTITION BY wearer_id)
