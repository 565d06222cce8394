-- Each sleep segment once: its finite minutes, those clipped at zero, and those spent asleep.
SELECT DISTINCT reading_id, wearer_id, ts, sleep_stage,
    if(isfinite(duration_minutes), duration_minutes, NULL) AS raw_minutes,
    if(raw_minutes < 0, 0, raw_minutes) AS clipped,
    if(lower(trim(sleep_stage, ' ')) = 'awake', 0 * clipped, clipped) AS asleep
FROM sleep_readings
