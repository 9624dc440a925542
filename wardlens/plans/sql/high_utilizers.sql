SELECT patient_id, first_name, last_name, age, insurance_type, total_encounters, ed_count,
       chronic_condition_count, multimorbidity
FROM gold_patient_360
WHERE ed_count >= 4 OR inpatient_count >= 3
