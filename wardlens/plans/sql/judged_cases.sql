-- The test cases with the judge's reply trimmed and lower-cased.
SELECT *, lower(regexp_replace(coalesce(judge_reply, ''), '^\s+|\s+$', '', 'g')) AS reply
FROM eval_cases
