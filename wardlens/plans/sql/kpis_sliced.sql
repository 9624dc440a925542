SELECT facility_name, encounter_year, count(*) AS total_encounters,
       count(DISTINCT patient_id) AS total_patients,
       count(readmitted) AS total_index_admissions,
       coalesce(avg(readmitted), 0) AS readmission_ratio,
       sum(billed)::DOUBLE AS total_billed,
       coalesce(sum(paid) / nullif(sum(billed), 0), 0) AS collection_rate,
       coalesce(sum(denied_count) / nullif(sum(claim_count), 0), 0) AS denial_rate
FROM encounter_outcomes
WHERE insurance_type = 'Medicare' AND age > 65
GROUP BY ALL
