SELECT note_id, code, preferred_name AS description, confidence, term AS evidence
FROM note_terms
WHERE term_kind = 'diagnosis' AND code IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY note_id, code
    ORDER BY list_position(['high', 'medium', 'low'], confidence), term_id) = 1
