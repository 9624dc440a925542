SELECT c.*, encounter_type, facility_name, department, primary_diagnosis_description,
       encounter_month, encounter_year
FROM silver_claims AS c
LEFT JOIN silver_encounters AS e ON c.encounter_id = e.encounter_id
