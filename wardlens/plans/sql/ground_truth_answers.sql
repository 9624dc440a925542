WITH lines (question_id, figure, first_column, line) AS (
    SELECT 1, 0, NULL,
           coalesce(printf('%.4f', round(avg(was_readmitted::INT * 10000)) / 10000), 'None')
    FROM gold_readmissions
    UNION ALL
    SELECT 2, avg_los, facility_name,
           printf('facility_name: %s, avg_los: %s', coalesce(facility_name, 'None'),
                  coalesce(round(avg_los::DECIMAL(24, 12), 4)::TEXT, 'None'))
    FROM longest_stay_facility
    UNION ALL
    SELECT 3, 0, NULL, (count(*) FILTER (has_diabetes))::TEXT FROM gold_population_health
    UNION ALL
    SELECT 4, denial_rate, insurance_type,
           printf('insurance_type: %s, denial_rate: %s', coalesce(insurance_type, 'None'),
                  round(denial_rate::DECIMAL(24, 12), 4)::TEXT)
    FROM denial_rate_by_insurance
    UNION ALL
    SELECT 5, total_encounters, patient_id,
           printf('patient_id: %s, first_name: %s, last_name: %s, total_encounters: %d', patient_id,
                  coalesce(first_name, 'None'), coalesce(last_name, 'None'), total_encounters)
    FROM top_patients
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY question_id ORDER BY figure DESC, first_column) AS n
    FROM lines
)
SELECT question_id,
       CASE count(line) WHEN 0 THEN 'No results' WHEN 1 THEN max(line)
            ELSE string_agg(n || '. ' || line, chr(10) ORDER BY n) END AS expected_answer
FROM (VALUES (1), (2), (3), (4), (5)) AS questions (question_id)
LEFT JOIN numbered USING (question_id)
GROUP BY question_id
