WITH stays AS (
    SELECT patient_id, readmitted, nights, total_charges, multimorbidity, h.risk_category,
           if(has_diabetes, 'yes', 'no') AS diabetes,
           ['neither', 'one', 'both'][
               1 + (has_diabetes IS TRUE)::INT + (has_heart_failure IS TRUE)::INT]
               AS diabetes_heart_failure,
           if(is_weekend, 'weekend', 'weekday') AS admission_day
    FROM encounter_outcomes
    JOIN gold_population_health AS h USING (patient_id)
    WHERE encounter_type = 'Inpatient'
)
SELECT dimension, cohort, count(DISTINCT patient_id) AS patient_count, count(*) AS stay_count,
       avg(readmitted) AS readmission_rate, avg(nights) AS avg_los,
       avg(total_charges) AS avg_charges
FROM stays UNPIVOT (cohort FOR dimension IN (
    multimorbidity, risk_category, diabetes, diabetes_heart_failure, admission_day))
GROUP BY ALL
