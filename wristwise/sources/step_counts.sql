-- Each step reading once, with the count also clipped at zero.
SELECT DISTINCT *, if(step_count < 0, 0, step_count) AS clipped FROM step_readings
