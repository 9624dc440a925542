WITH alerts AS (
    SELECT patient_id, reading_time, count(*) AS copies,
           reading_time - lag(reading_time) OVER (PARTITION BY patient_id ORDER BY reading_time)
               > INTERVAL 60 SECOND AS after_pause
    FROM scored_readings
    WHERE sirs_alert AND patient_id IS NOT NULL AND reading_time IS NOT NULL
    GROUP BY patient_id, reading_time
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY patient_id ORDER BY reading_time)
                  AS episode
    FROM alerts
)
SELECT patient_id, min(reading_time) AS episode_start, max(reading_time) AS episode_end,
       sum(copies)::BIGINT AS alert_count
FROM numbered
GROUP BY patient_id, episode
HAVING episode_end - episode_start >= INTERVAL 15 MINUTE
