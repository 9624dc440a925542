SELECT time_bucket(INTERVAL 30 SECOND, reading_time) AS window_start, facility_name,
       count(*) AS reading_count, round(avg(spo2_percent * 10)) / 10 AS avg_spo2
FROM monitor_readings
WHERE reading_time IS NOT NULL
GROUP BY ALL
