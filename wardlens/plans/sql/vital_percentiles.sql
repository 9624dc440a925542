SELECT facility_name,
       quantile_disc(heart_rate, 0.50)::DOUBLE AS hr_p50,
       quantile_disc(heart_rate, 0.95)::DOUBLE AS hr_p95,
       quantile_disc(temperature_f, 0.50) AS temp_p50,
       quantile_disc(temperature_f, 0.95) AS temp_p95,
       quantile_disc(spo2_percent, 0.05)::DOUBLE AS spo2_p5,
       quantile_disc(spo2_percent, 0.50)::DOUBLE AS spo2_p50
FROM recent_readings
WHERE reading_age < INTERVAL 10 MINUTE
GROUP BY facility_name
