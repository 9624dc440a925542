SELECT facility_name, count(*) FILTER (encounter_type = 'ED') AS ed_visits,
       sum(total_charges::DECIMAL(18, 2))::DOUBLE AS total_charges,
       avg(length_of_stay_days) FILTER (encounter_type = 'Inpatient') AS avg_inpatient_los,
       count(readmitted) AS index_admissions,
       avg(readmitted) AS readmission_rate,
       sum(denied_count) / nullif(sum(claim_count), 0) AS denial_rate,
       avg(readmitted) - (SELECT avg(readmitted) FROM encounter_outcomes) AS gap_to_network,
       avg(readmitted) > 0.15 IS TRUE AS above_benchmark
FROM encounter_outcomes
GROUP BY facility_name
