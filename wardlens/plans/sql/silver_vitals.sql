SELECT * REPLACE (
           CASE WHEN reading_time ~ '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d'
                THEN try_strptime(reading_time, '%Y-%m-%d %H:%M:%S') END AS reading_time),
       (temperature_f > 100.4 OR temperature_f < 96.8) AND heart_rate > 90 AND respiratory_rate > 20
           AS is_sirs_positive
FROM vitals
