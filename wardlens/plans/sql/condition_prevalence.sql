SELECT condition_name, count(patient_id) AS patient_count,
       coalesce(round(count(patient_id) * 1000 / (SELECT nullif(count(*), 0) FROM patients)) / 10,
                0) AS prevalence_pct
FROM (
    VALUES ('Diabetes'), ('Heart Failure'), ('COPD'), ('Hypertension'), ('Chronic Kidney Disease')
) AS diseases (condition_name)
LEFT JOIN gold_chronic_conditions USING (condition_name)
GROUP BY condition_name
