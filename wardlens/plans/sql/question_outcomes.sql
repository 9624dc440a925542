SELECT * EXCLUDE (expected_verdict, reply),
       CASE WHEN reply IN ('true', 'yes', '1') THEN 'passed'
            WHEN reply IN ('false', 'no', '0') THEN 'failed'
            ELSE 'unclear' END AS outcome
FROM judged_cases
WHERE expected_verdict IS NULL
