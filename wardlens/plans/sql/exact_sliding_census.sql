-- The true counts that the streaming census estimates.
SELECT window_start, facility_name, department, count(DISTINCT patient_id) AS patient_count,
       count(DISTINCT patient_id) FILTER (sirs_alert) AS sirs_alerts,
       count(DISTINCT patient_id) FILTER (spo2_percent < 90) AS critical_spo2
FROM windowed_readings
GROUP BY ALL
