-- The calls that the enrichment job has to make; the wording of their replies is the model's.
SELECT n.note_id, n.task, count(r.reply_id) AS earlier_attempts,
       length(replace(n.note_text, '\n', chr(10)))::INT AS input_chars
FROM (SELECT *, unnest(['summary', 'entities', 'codes']) AS task FROM clinical_notes) AS n
LEFT JOIN note_replies AS r ON n.note_id = r.note_id AND n.task = r.task
WHERE n.note_text IS NOT NULL
GROUP BY ALL
HAVING count(*) FILTER (r.reply_text IS NOT NULL AND r.error_text IS NULL) = 0
