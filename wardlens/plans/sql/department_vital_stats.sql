SELECT department, vital_sign, count(value) AS value_count, avg(value) AS mean_value,
       stddev_samp(value) AS stddev_value, min(value) AS min_value, max(value) AS max_value
FROM monitor_readings UNPIVOT INCLUDE NULLS (value FOR vital_sign IN (
    heart_rate, systolic_bp, diastolic_bp, temperature_f, respiratory_rate, spo2_percent,
    pain_level))
GROUP BY ALL
