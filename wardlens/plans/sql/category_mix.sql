WITH categories (column_name, category) AS (
    SELECT 'insurance_type', insurance_type FROM patients
    UNION ALL SELECT 'gender', gender FROM patients
    UNION ALL SELECT 'encounter_type', encounter_type FROM encounters
    UNION ALL SELECT 'facility_name', facility_name FROM encounters
    UNION ALL SELECT 'claim_status', claim_status FROM claims
    UNION ALL SELECT 'note_type', note_type FROM clinical_notes
    UNION ALL SELECT 'condition_category', condition_category FROM silver_conditions
    UNION ALL SELECT 'ed_visit_count', ed_visit_count::TEXT FROM gold_ed_utilization
    UNION ALL SELECT 'multimorbidity', multimorbidity FROM gold_population_health
)
SELECT column_name, category, count(*) AS row_count,
       count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS share
FROM categories
GROUP BY column_name, category
