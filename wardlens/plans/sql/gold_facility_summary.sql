SELECT facility_name, count(*) AS total_encounters,
       count(*) FILTER (encounter_type = 'Inpatient') AS inpatient_count,
       count(*) FILTER (encounter_type = 'ED') AS ed_count,
       round(avg(length_of_stay_days * 10) FILTER (encounter_type = 'Inpatient')) / 10
           AS avg_inpatient_los,
       sum(total_charges::DECIMAL(18, 2))::DOUBLE AS total_charges,
       count(DISTINCT patient_id) AS unique_patients,
       nullif(count(readmitted) FILTER (facility_name IS NOT NULL), 0) AS index_admissions,
       (sum(readmitted) FILTER (facility_name IS NOT NULL))::BIGINT AS readmissions_count,
       round(readmissions_count * 1000 / index_admissions) / 10 AS readmission_rate_pct
FROM encounter_outcomes
GROUP BY facility_name
