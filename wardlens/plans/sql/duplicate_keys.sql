WITH keyed (table_name, column_name, key_value, whole_row) AS (
    SELECT 'patients', 'patient_id', patient_id, to_json(t) FROM patients AS t
    UNION ALL SELECT 'encounters', 'encounter_id', encounter_id, to_json(t) FROM encounters AS t
    UNION ALL SELECT 'conditions', 'condition_id', condition_id, to_json(t) FROM conditions AS t
    UNION ALL SELECT 'medications', 'medication_id', medication_id, to_json(t) FROM medications AS t
    UNION ALL SELECT 'vitals', 'vital_id', vital_id, to_json(t) FROM vitals AS t
    UNION ALL SELECT 'clinical_notes', 'note_id', note_id, to_json(t) FROM clinical_notes AS t
    UNION ALL SELECT 'claims', 'claim_id', claim_id, to_json(t) FROM claims AS t
    UNION ALL SELECT 'claims', 'encounter_id', encounter_id, to_json(t) FROM claims AS t
)
SELECT table_name, column_name, key_value, count(*) AS row_count,
       count(DISTINCT whole_row) AS distinct_rows
FROM keyed
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
