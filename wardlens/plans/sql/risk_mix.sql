SELECT dimension, segment, risk_category, count(*) AS patient_count,
       count(*) / sum(count(*)) OVER (PARTITION BY dimension, segment) AS share
FROM (
    SELECT 'age_group' AS dimension, age_group AS segment, risk_category FROM silver_patients
    UNION ALL SELECT 'insurance_type', insurance_type, risk_category FROM silver_patients
)
GROUP BY dimension, segment, risk_category
