SELECT facility_name, department, patient_count AS total_patients, sirs_alerts, alert_pct
FROM department_census
WHERE NOT is_total
