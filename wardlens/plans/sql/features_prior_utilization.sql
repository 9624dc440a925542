SELECT stay.encounter_id AS index_encounter_id, stay.patient_id,
       count(past.encounter_id)::DOUBLE AS prior_encounters_12m,
       (count(*) FILTER (past.encounter_type = 'Inpatient'))::DOUBLE AS prior_admissions_12m,
       (count(*) FILTER (past.encounter_type = 'ED'))::DOUBLE AS prior_ed_visits_12m,
       (count(*) FILTER (past.encounter_type = 'Outpatient'))::DOUBLE AS prior_outpatient_12m,
       coalesce(sum(past.total_charges::DECIMAL(18, 2)), 0)::DOUBLE AS prior_total_charges_12m,
       coalesce(avg(past.length_of_stay_days), 0) AS prior_avg_los
FROM encounters AS stay
LEFT JOIN encounters AS past
       ON stay.patient_id = past.patient_id
      AND past.encounter_date BETWEEN stay.encounter_date - 365 AND stay.encounter_date - 1
WHERE stay.encounter_type = 'Inpatient'
GROUP BY ALL
