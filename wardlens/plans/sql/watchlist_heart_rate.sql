SELECT reading_time, patient_id, heart_rate
FROM recent_readings
WHERE reading_age < INTERVAL 10 MINUTE AND patient_id IN ('RT-P001', 'RT-P002', 'RT-P003')
