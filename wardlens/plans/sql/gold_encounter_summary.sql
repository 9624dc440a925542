SELECT e.* EXCLUDE (encounter_time, facility_id),
       age, age_group, gender, insurance_type, risk_category, race
FROM silver_encounters AS e
LEFT JOIN silver_patients AS p ON e.patient_id = p.patient_id
