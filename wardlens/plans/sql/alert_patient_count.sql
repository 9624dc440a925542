SELECT count(DISTINCT patient_id) AS alert_patients FROM active_alerts
