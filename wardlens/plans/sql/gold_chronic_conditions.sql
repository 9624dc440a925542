SELECT DISTINCT patient_id, condition_category AS condition_name, age, gender, insurance_type
FROM silver_conditions
JOIN patients USING (patient_id)
WHERE condition_type = 'Chronic'
  AND condition_category IN
      ('Diabetes', 'Heart Failure', 'COPD', 'Hypertension', 'Chronic Kidney Disease')
