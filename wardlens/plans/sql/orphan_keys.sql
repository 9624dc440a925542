WITH child_keys (child_table, child_column, parent_table, key) AS (
    SELECT 'gold_readmissions', 'index_encounter_id', 'silver_encounters', index_encounter_id
    FROM gold_readmissions
    UNION SELECT 'gold_financial', 'encounter_id', 'silver_encounters', encounter_id
    FROM gold_financial
    UNION SELECT 'gold_population_health', 'patient_id', 'silver_patients', patient_id
    FROM gold_population_health
    UNION SELECT 'gold_ed_utilization', 'patient_id', 'silver_patients', patient_id
    FROM gold_ed_utilization
    UNION SELECT 'gold_readmissions', 'patient_id', 'silver_patients', patient_id
    FROM gold_readmissions
), parent_keys (parent_table, key) AS (
    SELECT 'silver_encounters', encounter_id FROM encounters
    UNION SELECT 'silver_patients', patient_id FROM patients
), checks (child_table, child_column, parent_table) AS (
    VALUES ('gold_readmissions', 'index_encounter_id', 'silver_encounters'),
           ('gold_financial', 'encounter_id', 'silver_encounters'),
           ('gold_population_health', 'patient_id', 'silver_patients'),
           ('gold_ed_utilization', 'patient_id', 'silver_patients'),
           ('gold_readmissions', 'patient_id', 'silver_patients')
)
SELECT checks.*, count(c.child_table) AS distinct_keys,
       count(c.child_table) - count(p.key) AS orphan_count
FROM checks
LEFT JOIN child_keys AS c
       ON checks.child_table = c.child_table AND checks.child_column = c.child_column
LEFT JOIN parent_keys AS p ON c.parent_table = p.parent_table AND c.key = p.key
GROUP BY ALL
