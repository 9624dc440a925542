SELECT DISTINCT ON (patient_id, reading_time)
       patient_id, reading_time, count(*) OVER span AS reading_count,
       avg(heart_rate) OVER span AS avg_heart_rate,
       avg(systolic_bp) OVER span AS avg_systolic_bp,
       avg(diastolic_bp) OVER span AS avg_diastolic_bp,
       avg(temperature_f) OVER span AS avg_temperature_f,
       avg(respiratory_rate) OVER span AS avg_respiratory_rate,
       avg(spo2_percent) OVER span AS avg_spo2_percent,
       avg(pain_level) OVER span AS avg_pain_level
FROM monitor_readings
WHERE patient_id IS NOT NULL AND reading_time IS NOT NULL
WINDOW span AS (
    PARTITION BY patient_id ORDER BY reading_time
    RANGE BETWEEN INTERVAL 5 MINUTE - INTERVAL 1 MICROSECOND PRECEDING AND CURRENT ROW)
