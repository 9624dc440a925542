-- The bedside readings with the sepsis alert rule applied.
SELECT *,
       if(temperature_f > 100.4 OR temperature_f < 96.8, 1, 0) + if(heart_rate > 90, 1, 0)
           + if(respiratory_rate > 20, 1, 0) AS sirs_criteria_met,
       sirs_criteria_met >= 2 AS sirs_alert
FROM monitor_readings
