SELECT unnest(['csv', 'json']) AS file_format, reading_id, wearer_id, nullif(ts_text, '') AS ts_text, heart_rate,
    step_count, nullif(sleep_stage, '') AS sleep_stage, duration_minutes, skin_temp, nullif(note, '') AS note
FROM {{mixed_rows}}
