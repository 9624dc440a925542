SELECT patient_id, count(*) AS total_encounters,
       count(*) FILTER (encounter_type = 'Inpatient') AS inpatient_count,
       count(*) FILTER (encounter_type = 'ED') AS ed_count,
       count(*) FILTER (encounter_type = 'Outpatient') AS outpatient_count,
       round(sum(length_of_stay_days) * 10 / count(length_of_stay_days)) / 10 AS avg_los,
       sum(total_charges::DECIMAL(18, 2))::DOUBLE AS total_charges,
       min(encounter_date) AS first_encounter, max(encounter_date) AS last_encounter
FROM encounters
GROUP BY patient_id
