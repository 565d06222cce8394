SELECT wearer_id, date_trunc('hour', ts) AS bin_start, coalesce(sum(clipped), 0)::BIGINT AS step_count,
    count(*) AS n_readings, max(received_at) AS last_received_at
FROM {{step_counts}}
WHERE ts IS NOT NULL
GROUP BY ALL
