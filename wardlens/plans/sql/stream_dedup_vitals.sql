SELECT DISTINCT * EXCLUDE (received_at)
FROM monitor_readings
WHERE patient_id IS NOT NULL AND reading_time IS NOT NULL
