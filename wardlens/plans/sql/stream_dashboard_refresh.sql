WITH refreshes AS (
    SELECT DISTINCT time_bucket(INTERVAL 30 SECOND, received_at - INTERVAL 1 MICROSECOND)
                        + INTERVAL 30 SECOND AS refresh_time
    FROM monitor_messages
), history AS (
    SELECT * FROM scored_readings
    UNION ALL BY NAME
    SELECT * FROM stream_land_vitals JOIN monitor_messages USING (message_id)
), seen AS (
    SELECT * FROM refreshes JOIN history
    ON received_at <= refresh_time AND reading_time > refresh_time - INTERVAL 5 MINUTE
), tiles AS (
    SELECT refresh_time, 'active_alerts' AS tile, facility_name, department, patient_id,
           count(*) AS alerts, round(avg(heart_rate)) AS avg_hr,
           round(avg(spo2_percent)) AS avg_spo2
    FROM seen WHERE sirs_alert GROUP BY ALL
    UNION ALL
    SELECT refresh_time, 'department_census', facility_name, department, NULL,
           count(DISTINCT patient_id) FILTER (sirs_alert), round(avg(heart_rate)),
           round(avg(spo2_percent))
    FROM seen GROUP BY ALL
)
SELECT refresh_time, tile,
       row_number() OVER (PARTITION BY refresh_time, tile
                          ORDER BY alerts DESC, facility_name, department, patient_id)::INT
           AS position,
       * EXCLUDE (refresh_time, tile)
FROM tiles
