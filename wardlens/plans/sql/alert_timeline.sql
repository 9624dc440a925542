SELECT date_trunc('minute', reading_time) AS window_start, facility_name, count(*) AS alert_count
FROM recent_readings
WHERE sirs_alert AND reading_age < INTERVAL 30 MINUTE
GROUP BY ALL
