-- The readings up to the dashboards' default time, with their age at that time.
SELECT *, TIMESTAMP '2026-04-01 02:00:00' - reading_time AS reading_age
FROM scored_readings
WHERE reading_time <= TIMESTAMP '2026-04-01 02:00:00'
