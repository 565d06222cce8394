WITH bins AS (
    SELECT user_id AS wearer_id, 60 AS step, date_trunc('hour', ts) AS bin_start,
        avg(value) FILTER (isfinite(value)) AS v,
        first(event_type ORDER BY ts, event_id, event_type) FILTER (event_type IS NOT NULL) AS kind
    FROM events
    WHERE user_id IS NOT NULL AND ts IS NOT NULL
    GROUP BY ALL
)
SELECT wearer_id AS user_id, bin_start, coalesce(v0 + (v1 - v0) * progress, v0, v1) AS metric_value,
    coalesce(
        last_value(kind IGNORE NULLS) OVER (PARTITION BY wearer_id ORDER BY bin_start),
        last_value(kind IGNORE NULLS) OVER (PARTITION BY wearer_id ORDER BY bin_start DESC)
    ) AS event_type
FROM {{complete_grid}}
