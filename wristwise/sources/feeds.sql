-- The three feeds as one long table.
SELECT wearer_id, 'heart_rate' AS data_type, reading_id, ts, heart_rate AS v, NULL AS sleep_stage FROM {{heart_rates}}
UNION ALL
SELECT wearer_id, 'steps', reading_id, ts, step_count::DOUBLE, NULL FROM {{step_counts}}
UNION ALL
SELECT wearer_id, 'sleep', reading_id, ts, raw_minutes, sleep_stage FROM {{sleep_segments}}
