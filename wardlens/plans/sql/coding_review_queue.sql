WITH coded AS (
    SELECT e.encounter_id, e.patient_id, primary_diagnosis_code, note_id, suggested_icd10_details
    FROM note_insights JOIN clinical_notes AS n USING (note_id)
    JOIN encounters AS e ON n.encounter_id = e.encounter_id
    WHERE NOT list_contains(failed_tasks, 'codes')
), suggested AS (
    SELECT * EXCLUDE (suggested_icd10_details), unnest(suggested_icd10_details, recursive := true),
           generate_subscripts(suggested_icd10_details, 1) AS place
    FROM coded
)
SELECT encounter_id, code, patient_id,
       if(code IN (SELECT code FROM clinical_terms), 'not_recorded', 'unknown_code') AS finding,
       count(DISTINCT note_id) OVER of_code AS note_count, note_id, confidence, evidence
FROM suggested AS s
WHERE code IS NOT NULL AND code IS DISTINCT FROM primary_diagnosis_code AND NOT EXISTS (
    SELECT * FROM conditions AS c WHERE c.patient_id = s.patient_id AND c.condition_code = s.code)
WINDOW of_code AS (PARTITION BY encounter_id, code)
QUALIFY row_number() OVER (
    of_code ORDER BY list_position(['high', 'medium', 'low'], lower(confidence)), note_id, place
) = 1
UNION
SELECT encounter_id, primary_diagnosis_code, patient_id, 'unsupported', 0, NULL, NULL, NULL
FROM coded AS c
WHERE primary_diagnosis_code IS NOT NULL AND NOT EXISTS (
    SELECT * FROM suggested AS s
    WHERE s.encounter_id = c.encounter_id AND s.code = c.primary_diagnosis_code)
