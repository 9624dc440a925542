SELECT grouping(facility_name) = 1 AS is_total, facility_name, department,
       count(DISTINCT patient_id) AS patient_count,
       count(DISTINCT patient_id) FILTER (sirs_alert) AS sirs_alerts,
       count(DISTINCT patient_id) FILTER (spo2_percent < 90) AS critical_spo2,
       round(sirs_alerts * 1000 / nullif(patient_count, 0)) / 10 AS alert_pct,
       round(avg(heart_rate)) AS avg_hr, round(avg(spo2_percent)) AS avg_spo2
FROM recent_readings
WHERE reading_age < INTERVAL 5 MINUTE
GROUP BY GROUPING SETS ((facility_name, department), ())
