SELECT reading_time, heart_rate, temperature_f, respiratory_rate, spo2_percent, sirs_alert
FROM scored_readings
WHERE patient_id = 'RT-P001'
ORDER BY reading_time NULLS FIRST
