-- Each term's lower-cased words between spaces, to be searched for in a text written the same way.
SELECT *, ' ' || lower(array_to_string(regexp_extract_all(term, '[\p{L}\p{N}]+'), ' ')) || ' '
              AS phrase
FROM clinical_terms
WHERE regexp_matches(term, '[\p{L}\p{N}]')
