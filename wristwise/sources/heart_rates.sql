-- Each heart rate reading once, with non-finite values as null.
SELECT DISTINCT reading_id, wearer_id, ts, if(isfinite(heart_rate), heart_rate, NULL) AS heart_rate
FROM heart_rate_readings
