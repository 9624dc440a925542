WITH lists AS (
    SELECT strftime(note_date, '%Y-%m') AS note_month,
           concat(' ', lower(array_to_string(
               regexp_extract_all(replace(note_text, '\n', ' '), '[\p{L}\p{N}]+'), ' ')), ' ') AS words,
           unnest(['diagnoses', 'medications', 'procedures', 'allergies']) AS entity_kind,
           unnest([extracted_diagnoses, extracted_medications, extracted_procedures, allergies])
               AS items
    FROM note_insights
    JOIN silver_clinical_notes USING (note_id)
)
SELECT note_month, entity_kind, sum(len(items))::BIGINT AS entities,
       sum(len([item FOR item IN items IF NOT contains(words, concat(' ', lower(array_to_string(
           regexp_extract_all(item, '[\p{L}\p{N}]+'), ' ')), ' '))]))::BIGINT AS unsupported,
       unsupported / nullif(entities, 0) AS unsupported_rate
FROM lists
GROUP BY note_month, entity_kind
