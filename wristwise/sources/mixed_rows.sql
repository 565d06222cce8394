-- Each all-metric row once, with its time text parsed.
WITH parts AS (
    SELECT *, regexp_extract(
        trim(ts_text, ' '),
        '^(\d{4}-\d\d-\d\d)(?:[ T]((?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?)(?:Z|([+-])(\d\d):([0-5]\d))?)?$',
        ['date', 'clock', 'sign', 'hh', 'mm']
    ) AS p
    FROM (SELECT DISTINCT * FROM mixed_readings)
), zoned AS (
    SELECT *, coalesce(try_cast(p.hh AS INT) * 60 + try_cast(p.mm AS INT), 0) * if(p.sign = '-', -1, 1) AS east
    FROM parts
)
SELECT reading_id, wearer_id, ts_text, step_count, sleep_stage, note,
    CASE WHEN p.date >= '0001' AND abs(east) <= 18 * 60
        THEN try_cast(trim(p.date || ' ' || p.clock) AS TIMESTAMP) - to_minutes(east)
    END AS ts,
    if(isfinite(heart_rate), heart_rate, NULL) AS heart_rate,
    if(isfinite(duration_minutes), duration_minutes, NULL) AS duration_minutes,
    if(isfinite(skin_temp), skin_temp, NULL) AS skin_temp
FROM zoned
