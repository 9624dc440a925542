WITH latest AS (
    SELECT * FROM note_replies QUALIFY reply_id = max(reply_id) OVER (PARTITION BY note_id, task)
), usable AS (
    SELECT * FROM parse_model_replies
    WHERE outcome = 'parsed' AND reply_id IN (SELECT reply_id FROM latest)
)
SELECT n.note_id, n.patient_id, n.note_type,
       regexp_replace(s.reply_text, '^\s+|\s+$', '', 'g') AS ai_summary,
       coalesce(e.diagnoses, []) AS extracted_diagnoses,
       coalesce(e.medications, []) AS extracted_medications,
       coalesce(e.procedures, []) AS extracted_procedures,
       coalesce(e.vitals_mentioned, []) AS vitals_mentioned,
       coalesce(e.allergies, []) AS allergies, e.follow_up,
       [coalesce(item.code, '') FOR item IN coalesce(c.codes, [])] AS suggested_icd10_codes,
       coalesce(c.codes, []) AS suggested_icd10_details,
       if(c.note_id IS NULL, ['codes'], []) || if(e.note_id IS NULL, ['entities'], [])
           || if(s.reply_text IS NULL, ['summary'], []) AS failed_tasks
FROM clinical_notes AS n
LEFT JOIN latest AS s ON n.note_id = s.note_id AND s.task = 'summary' AND s.error_text IS NULL
LEFT JOIN usable AS e ON n.note_id = e.note_id AND e.task = 'entities'
LEFT JOIN usable AS c ON n.note_id = c.note_id AND c.task = 'codes'
