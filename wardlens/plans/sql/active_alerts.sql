SELECT patient_id, facility_name, department, max(reading_time) AS latest_reading,
       round(avg(heart_rate)) AS avg_hr,
       if(max(abs(temperature_f)) < 1e9,
          round(sum(try_cast(temperature_f AS DECIMAL(18, 8))) * 10 / count(temperature_f)) / 10,
          round(avg(temperature_f), 1)) AS avg_temp,
       round(avg(respiratory_rate)) AS avg_rr, round(avg(spo2_percent)) AS avg_spo2,
       count(*) AS alert_count
FROM recent_readings
WHERE sirs_alert AND reading_age < INTERVAL 5 MINUTE
GROUP BY ALL
