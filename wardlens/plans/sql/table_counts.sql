SELECT 'patients' AS table_name, count(*) AS row_count FROM patients
UNION ALL SELECT 'encounters', count(*) FROM encounters
UNION ALL SELECT 'conditions', count(*) FROM conditions
UNION ALL SELECT 'medications', count(*) FROM medications
UNION ALL SELECT 'vitals', count(*) FROM vitals
UNION ALL SELECT 'clinical_notes', count(*) FROM clinical_notes
UNION ALL SELECT 'claims', count(*) FROM claims
