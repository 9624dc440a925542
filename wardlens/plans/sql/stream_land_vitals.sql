WITH readings AS (
    SELECT message_id, patient_id, payload ->> 'facility_name' AS facility_name,
           payload ->> 'department' AS department, payload ->> 'condition' AS patient_condition,
           reading_time,
           [if(json_type(sign) IN ('BIGINT', 'UBIGINT'), try_cast(sign AS INT), NULL)
            FOR sign IN json_extract(payload, ['heart_rate', 'systolic_bp', 'diastolic_bp',
                                               'respiratory_rate', 'spo2_percent', 'pain_level'])]
               AS whole_signs,
           CASE WHEN json_type(payload, 'temperature_f') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN (payload -> 'temperature_f')::DOUBLE END AS temperature_f
    FROM decoded_messages
    WHERE patient_id IS NOT NULL AND reading_time IS NOT NULL
)
SELECT * EXCLUDE (whole_signs, temperature_f),
       whole_signs[1] AS heart_rate, whole_signs[2] AS systolic_bp, whole_signs[3] AS diastolic_bp,
       temperature_f, whole_signs[4] AS respiratory_rate, whole_signs[5] AS spo2_percent,
       whole_signs[6] AS pain_level,
       if(temperature_f > 100.4 OR temperature_f < 96.8, 1, 0) + if(heart_rate > 90, 1, 0)
           + if(respiratory_rate > 20, 1, 0) AS sirs_criteria_met,
       sirs_criteria_met >= 2 AS sirs_alert
FROM readings
