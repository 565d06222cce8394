WITH raw AS (
    SELECT 'heart_rate' AS data_type, count(*) AS rows_read FROM heart_rate_readings
    UNION ALL
    SELECT 'steps', count(*) FROM step_readings
    UNION ALL
    SELECT 'sleep', count(*) FROM sleep_readings
), once AS (
    SELECT data_type, count(*) AS n_distinct, count(ts) AS n_timed FROM {{feeds}} GROUP BY ALL
), kept AS (
    SELECT 'heart_rate' AS data_type, wearer_id, ts, heart_rate AS x, is_outlier, NULL AS stage FROM {{clean_heart_rate}}
    UNION ALL
    SELECT 'steps', wearer_id, ts, step_count, is_outlier, NULL FROM {{clean_steps}}
    UNION ALL
    SELECT 'sleep', wearer_id, ts, duration_minutes, is_outlier, sleep_stage FROM {{clean_sleep}}
), bins AS (
    -- The grid is completed per wearer_id, which here stands for the whole key of a series.
    SELECT {data_type: data_type, wearer: kept.wearer_id} AS wearer_id, 15 AS step,
        time_bucket(INTERVAL 15 MINUTE, ts) AS bin_start, if(data_type = 'heart_rate', avg(x), sum(x)) AS v,
        count(*) AS n, count(*) FILTER (is_outlier) AS n_flagged, count(stage) AS n_stages
    FROM kept
    GROUP BY data_type, kept.wearer_id, bin_start
), series AS (
    SELECT wearer_id.data_type AS data_type, sum(n) AS n, sum(n_flagged) AS n_flagged, count(*) AS n_bins,
        count(*) - count(n) AS n_empty,
        sum(coalesce(v, if(wearer_id.data_type = 'heart_rate', v0 + (v1 - v0) * progress, 0))) AS total,
        if(wearer_id.data_type = 'sleep' AND sum(n_stages) = 0, count(*), 0) AS null_cells
    FROM {{complete_grid}}
    GROUP BY wearer_id
), grids AS (
    SELECT data_type, count(*) AS n_wearers, sum(n) AS n, sum(n_flagged) AS n_flagged, sum(n_bins) AS n_bins,
        sum(n_empty) AS n_empty, sum(total) AS total, sum(null_cells) AS null_cells
    FROM series
    GROUP BY ALL
)
SELECT data_type, rows_read, rows_read - coalesce(n_distinct, 0) AS repeated_rows,
    coalesce(n_distinct - n_timed, 0) AS untimed_rows, (coalesce(n_timed, 0) - coalesce(n, 0))::BIGINT AS dropped_rows,
    coalesce(n, 0)::BIGINT AS clean_rows, coalesce(n_flagged, 0)::BIGINT AS outliers_flagged,
    coalesce(n_wearers, 0) AS n_wearers, coalesce(n_bins, 0)::BIGINT AS aligned_rows,
    coalesce(n_empty, 0)::BIGINT AS empty_bins, total / n_bins AS avg_value,
    100 - 25 * null_cells / n_bins AS quality_pct, (n_bins - n_wearers) / 4 AS hours_covered
FROM raw LEFT JOIN once USING (data_type) LEFT JOIN grids USING (data_type)
