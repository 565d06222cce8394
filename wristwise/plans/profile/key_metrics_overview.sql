SELECT wearer_id, avg(hr) AS avg_heart_rate, min(hr) AS min_heart_rate, max(hr) AS max_heart_rate,
    stddev_samp(hr) AS std_heart_rate, coalesce(sum(walked), 0)::BIGINT AS total_steps, avg(walked) AS avg_steps,
    max(walked)::BIGINT AS max_steps, avg(slept) AS avg_sleep_hours, min(slept) AS min_sleep_hours,
    max(slept) AS max_sleep_hours, count(*) FILTER (data_type = 'sleep') AS sleep_records,
    count(*) FILTER (data_type <> 'sleep') AS data_points
FROM (
    SELECT *, if(data_type = 'heart_rate', v, NULL) AS hr, if(data_type = 'steps', v, NULL) AS walked,
        if(data_type = 'sleep', v / 60, NULL) AS slept
    FROM {{feeds}}
)
GROUP BY wearer_id
