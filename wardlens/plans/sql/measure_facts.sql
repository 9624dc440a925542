-- The rows of all fact tables, one below the other, with the segment of their patient.
SELECT 'encounter' AS fact, age_group, insurance_type, patient_id, encounter_type, nights,
       readmitted, days_to_readmission
FROM encounter_outcomes
UNION ALL BY NAME
SELECT 'claim' AS fact, age_group, insurance_type, is_denied::INT AS denied,
       claim_amount::DECIMAL(18, 2) AS billed, paid_amount::DECIMAL(18, 2) AS paid
FROM silver_claims
LEFT JOIN gold_encounter_summary USING (encounter_id)
UNION ALL BY NAME
SELECT 'patient' AS fact, age_group, insurance_type, chronic_condition_count,
       (has_diabetes IS TRUE)::INT AS diabetic
FROM gold_population_health
