SELECT p.*, coalesce(entries, 0) AS chronic_condition_count,
       has_diabetes, has_heart_failure, has_copd, has_hypertension, has_ckd,
       CASE WHEN entries >= 3 THEN 'High (3+)' WHEN entries >= 1 THEN 'Moderate (1-2)'
            ELSE 'None' END AS multimorbidity
FROM silver_patients AS p
LEFT JOIN (
    SELECT patient_id, count(*) AS entries,
           'Diabetes' IN list(condition_category) AS has_diabetes,
           'Heart Failure' IN list(condition_category) AS has_heart_failure,
           'COPD' IN list(condition_category) AS has_copd,
           'Hypertension' IN list(condition_category) AS has_hypertension,
           'Chronic Kidney Disease' IN list(condition_category) AS has_ckd
    FROM silver_conditions
    WHERE condition_type = 'Chronic'
    GROUP BY patient_id
) AS c ON p.patient_id = c.patient_id
