SELECT p.*, e.* EXCLUDE (patient_id), c.* EXCLUDE (patient_id),
       chronic_condition_count, multimorbidity,
       has_diabetes, has_heart_failure, has_copd, has_hypertension, has_ckd,
       (ed_count >= 4 OR inpatient_count >= 3) IS TRUE AS is_high_utilizer,
       coalesce(round(denied_claims * 1000 / total_claims) / 10, 0) AS denial_rate
FROM silver_patients AS p
JOIN gold_population_health AS h ON p.patient_id = h.patient_id
LEFT JOIN patient_encounter_rollup AS e ON p.patient_id = e.patient_id
LEFT JOIN patient_claim_rollup AS c ON p.patient_id = c.patient_id
