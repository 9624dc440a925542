-- The sixteen measures per segment and for the whole network.
SELECT grouping(age_group) = 1 AS is_network, age_group, insurance_type,
       count(*) FILTER (fact = 'encounter') AS total_encounters,
       count(DISTINCT patient_id) AS total_patients,
       count(*) FILTER (encounter_type = 'ED') AS ed_visits,
       count(*) FILTER (encounter_type = 'Inpatient') AS inpatient_admissions,
       avg(nights) AS avg_length_of_stay,
       count(readmitted) AS total_index_admissions,
       count(*) FILTER (readmitted = 1) AS total_readmissions,
       coalesce(avg(readmitted), 0) AS readmission_ratio,
       avg(days_to_readmission) AS avg_days_to_readmission,
       coalesce(sum(paid), 0)::DOUBLE AS total_revenue,
       coalesce(sum(billed), 0)::DOUBLE AS total_billed,
       coalesce(sum(paid) / nullif(sum(billed), 0), 0) AS collection_rate,
       coalesce(avg(denied), 0) AS denial_rate,
       coalesce(sum(billed) FILTER (denied = 1), 0)::DOUBLE AS revenue_lost_to_denials,
       count(*) FILTER (chronic_condition_count >= 3) AS patients_with_multimorbidity,
       coalesce(avg(diabetic), 0) AS diabetes_prevalence
FROM measure_facts
GROUP BY GROUPING SETS ((age_group, insurance_type), ())
