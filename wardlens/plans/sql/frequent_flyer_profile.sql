WITH flyer_visits AS (
    SELECT *
    FROM gold_encounter_summary
    WHERE encounter_type = 'ED' AND patient_id IS NOT NULL AND encounter_year IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY patient_id, encounter_year) >= 4
), diagnoses AS (
    SELECT insurance_type, flyer_count, primary_diagnosis_description, count(*) AS visit_count,
           count(DISTINCT patient_id) AS patient_count
    FROM (
        SELECT *, count(DISTINCT patient_id) OVER (PARTITION BY insurance_type) AS flyer_count
        FROM flyer_visits
    )
    GROUP BY ALL
)
SELECT insurance_type,
       row_number() OVER (
           PARTITION BY insurance_type
           ORDER BY visit_count DESC, primary_diagnosis_description)::INT AS position,
       * EXCLUDE (insurance_type)
FROM diagnoses
QUALIFY position <= 5
