SELECT * REPLACE (
    CASE WHEN note_date ~ '\d{4}-\d\d-\d\d' THEN try_cast(note_date AS DATE) END AS note_date)
FROM clinical_notes
