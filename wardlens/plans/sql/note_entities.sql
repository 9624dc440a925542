WITH found AS (
    SELECT note_id, replace(note_text, '\n', chr(10)) AS text,
           list(CASE term_kind WHEN 'diagnosis' THEN preferred_name END) AS diagnoses,
           list(CASE term_kind WHEN 'medication' THEN preferred_name END) AS medications,
           list(CASE term_kind WHEN 'procedure' THEN preferred_name END) AS procedures,
           list(CASE term_kind WHEN 'allergen' THEN preferred_name END) AS allergies
    FROM clinical_notes
    LEFT JOIN note_terms USING (note_id)
    GROUP BY ALL
)
SELECT note_id, list_sort(list_distinct(COLUMNS(* EXCLUDE (note_id, text)))),
       [hit
        FOR hit IN regexp_extract_all(coalesce(text, ''),
                                      '[\p{L}\p{N}]*(?:HR|BP|Temp|RR|SpO2) \d+(?:[./]\d+)?')
        IF regexp_matches(hit, '^(HR|BP|Temp|RR|SpO2) ')] AS vitals_mentioned,
       regexp_replace(regexp_extract_all(text, '(?im)^\s*follow-up:(.*)$', 1)[1], '^\s+|\s+$', '',
                      'g') AS follow_up
FROM found
