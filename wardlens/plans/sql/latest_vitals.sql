SELECT reading_time, patient_id, facility_name, department, heart_rate, systolic_bp, diastolic_bp,
       temperature_f, respiratory_rate, spo2_percent, sirs_alert
FROM scored_readings
WHERE patient_id IS NOT NULL AND reading_time IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY patient_id
    ORDER BY reading_time DESC, received_at DESC, facility_name DESC, department DESC,
             heart_rate DESC, systolic_bp DESC, diastolic_bp DESC, temperature_f DESC,
             respiratory_rate DESC, spo2_percent DESC) = 1
