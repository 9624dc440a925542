SELECT attending_provider, count(*) AS total_encounters,
       count(DISTINCT patient_id) AS patients_seen,
       avg(risk_score) FILTER (visit_number = 1) AS avg_risk_score,
       count(readmitted) AS index_admissions,
       coalesce(avg(readmitted), 0) AS readmission_rate,
       avg(nights) AS avg_los,
       avg(total_charges) AS avg_charges
FROM (
    SELECT *, row_number() OVER (PARTITION BY attending_provider, patient_id) AS visit_number
    FROM encounter_outcomes
)
LEFT JOIN patients USING (patient_id)
GROUP BY attending_provider
