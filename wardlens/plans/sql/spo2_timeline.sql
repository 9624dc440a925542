SELECT time_bucket(INTERVAL 30 SECOND, reading_time) AS window_start, facility_name,
       count(*) AS reading_count, round(avg(spo2_percent * 10)) / 10 AS avg_spo2
FROM recent_readings
WHERE reading_age < INTERVAL 10 MINUTE
GROUP BY ALL
