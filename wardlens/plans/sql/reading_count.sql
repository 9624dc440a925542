SELECT count(*) AS reading_count FROM monitor_readings
