SELECT condition_name, count(*) AS patient_count
FROM gold_chronic_conditions
GROUP BY condition_name
