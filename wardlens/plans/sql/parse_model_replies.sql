WITH trimmed AS (
    SELECT *, regexp_replace(reply_text, '^\s+|\s+$', '', 'g') AS text
    FROM note_replies
    WHERE task IN ('entities', 'codes')
), unfenced AS (
    SELECT *,
           if(text LIKE '```%',
              regexp_replace(regexp_replace(text, '^.*', ''), '(?s)^(.*)```.*$', '\1'),
              text) AS body
    FROM trimmed
), judged AS (
    SELECT *,
           CASE WHEN error_text IS NOT NULL OR reply_text IS NULL THEN 'call_failed'
                WHEN NOT json_valid(body) THEN 'unparsed'
                WHEN task = 'entities' AND json_type(body) = 'OBJECT' THEN 'parsed'
                WHEN task = 'codes' AND json_type(body) = 'ARRAY'
                     AND list_has_all(['OBJECT'], json_type(body, '$[*]')) THEN 'parsed'
                ELSE 'unparsed' END AS outcome,
           CASE WHEN outcome = 'parsed' THEN body::JSON ELSE '{}'::JSON END AS reply
    FROM unfenced
)
SELECT reply_id, note_id, task, outcome,
       reply ->> '$.diagnoses[*]' AS diagnoses, reply ->> '$.medications[*]' AS medications,
       reply ->> '$.procedures[*]' AS procedures,
       reply ->> '$.vitals_mentioned[*]' AS vitals_mentioned,
       reply ->> '$.allergies[*]' AS allergies, reply ->> '$.follow_up' AS follow_up,
       [{code: (item ->> 'code'), description: (item ->> 'description'),
         confidence: (item ->> 'confidence'), evidence: (item ->> 'evidence')}
        FOR item IN json_extract(reply, '$[*]') IF (item ->> 'error') IS NULL] AS codes,
       error_text, CASE WHEN outcome = 'unparsed' THEN reply_text END AS raw_text
FROM judged
