SELECT patient_id, department, reading_time, temperature_f, heart_rate, respiratory_rate,
       sirs_criteria_met
FROM scored_readings
WHERE sirs_alert
