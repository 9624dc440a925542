WITH baselines AS (
    SELECT DISTINCT ON (patient_id, reading_time, temperature_f)
           patient_id, reading_time, temperature_f, count(*) OVER baseline AS baseline_count,
           avg(temperature_f) OVER baseline AS baseline_mean,
           stddev_samp(temperature_f) OVER baseline AS baseline_stddev,
           min(temperature_f) OVER baseline < max(temperature_f) OVER baseline AS varies
    FROM monitor_readings
    WHERE patient_id IS NOT NULL AND reading_time IS NOT NULL AND temperature_f IS NOT NULL
    WINDOW baseline AS (
        PARTITION BY patient_id ORDER BY reading_time
        RANGE BETWEEN INTERVAL 10 MINUTE PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
)
SELECT * EXCLUDE (varies), (temperature_f - baseline_mean) / nullif(baseline_stddev, 0) AS z_score
FROM baselines
WHERE baseline_count >= 10 AND varies AND abs(round(z_score, 6)) > 3
