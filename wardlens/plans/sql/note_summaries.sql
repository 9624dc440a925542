WITH split AS (
    SELECT note_id,
           regexp_split_to_array(
               regexp_replace(replace(note_text, '\n', chr(10)), '([.!?])\s', '\1' || chr(10), 'g'),
               '[\r\n]') AS pieces
    FROM clinical_notes
), sentences AS (
    SELECT *, ' ' || lower(array_to_string(regexp_extract_all(sentence, '[\p{L}\p{N}]+'), ' '))
                  || ' ' AS words
    FROM (
        SELECT note_id, generate_subscripts(pieces, 1) AS number,
               regexp_replace(unnest(pieces), '^\s+|\s+$', '', 'g') AS sentence
        FROM split
    )
    WHERE sentence <> ''
), relevant AS (
    SELECT DISTINCT words, true AS is_relevant
    FROM (SELECT DISTINCT words FROM sentences)
    JOIN term_phrases ON contains(words, phrase)
)
SELECT note_id, count(sentence)::INT AS sentence_count,
       array_to_string(coalesce(
           (list(sentence ORDER BY number) FILTER (is_relevant))[:3],
           (list(sentence ORDER BY number) FILTER (sentence IS NOT NULL))[:2]), ' ') AS summary
FROM clinical_notes
LEFT JOIN sentences USING (note_id)
LEFT JOIN relevant USING (words)
GROUP BY note_id
