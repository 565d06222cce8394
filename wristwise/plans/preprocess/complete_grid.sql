-- Adds the empty bins to `bins` (wearer_id, step, bin_start, v), which the using statement defines,
-- with the nearest value before (v0 at t0) and after (v1 at t1) each bin.
SELECT *,
    last_value(v IGNORE NULLS) OVER back AS v0, max(epoch(bin_start)) FILTER (v IS NOT NULL) OVER back AS t0,
    last_value(v IGNORE NULLS) OVER ahead AS v1, min(epoch(bin_start)) FILTER (v IS NOT NULL) OVER ahead AS t1,
    (epoch(bin_start) - t0) / nullif(t1 - t0, 0) AS progress
FROM (
    SELECT wearer_id, unnest(generate_series(min(bin_start), max(bin_start), to_minutes(min(step)))) AS bin_start
    FROM bins
    GROUP BY wearer_id
) LEFT JOIN bins USING (wearer_id, bin_start)
WINDOW back AS (PARTITION BY wearer_id ORDER BY bin_start), ahead AS (PARTITION BY wearer_id ORDER BY bin_start DESC)
