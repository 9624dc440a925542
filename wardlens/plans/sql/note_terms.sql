-- The terms that each note mentions.
SELECT note_id, t.*
FROM (
    SELECT note_id,
           ' ' || lower(array_to_string(
               regexp_extract_all(replace(note_text, '\n', ' '), '[\p{L}\p{N}]+'), ' ')) || ' '
               AS words
    FROM clinical_notes
)
JOIN term_phrases AS t ON contains(words, phrase)
