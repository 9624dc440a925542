WITH ranges (column_name, low, high) AS (
    VALUES ('heart_rate', 40, 180), ('systolic_bp', 70, 220), ('diastolic_bp', 40, 130),
           ('temperature_f', 95, 106), ('respiratory_rate', 8, 40), ('spo2_percent', 70, 100),
           ('pain_level', 0, 10)
), checks AS (
    SELECT 'vitals' AS table_name, * FROM ranges
    UNION ALL
    SELECT 'monitor_readings', column_name, if(column_name = 'systolic_bp', 60, low), high
    FROM ranges
), signs AS (
    SELECT table_name, column_name, value, true AS present
    FROM (
        SELECT 'vitals' AS table_name, * EXCLUDE (reading_time) FROM vitals
        UNION ALL BY NAME
        SELECT 'monitor_readings' AS table_name, * EXCLUDE (reading_time) FROM monitor_readings
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        heart_rate, systolic_bp, diastolic_bp, temperature_f, respiratory_rate, spo2_percent,
        pain_level))
)
SELECT table_name, column_name, count(present) AS row_count,
       count(present) - count(value) AS null_count,
       count(*) FILTER (value < low) AS below_count, count(*) FILTER (value > high) AS above_count
FROM checks
LEFT JOIN signs USING (table_name, column_name)
GROUP BY ALL
