SELECT case_id, evaluation_id, left(question, 50) AS short_question, expected_verdict,
       CASE WHEN reply LIKE 'yes%' THEN 'yes' WHEN reply LIKE 'no%' THEN 'no'
            ELSE 'unexpected: ' || reply END AS judge_verdict,
       judge_verdict = expected_verdict AS is_correct
FROM judged_cases
WHERE expected_verdict IS NOT NULL
