SELECT date_trunc('minute', reading_time) AS window_start, facility_name, count(*) AS alert_count
FROM scored_readings
WHERE sirs_alert AND reading_time IS NOT NULL
GROUP BY ALL
