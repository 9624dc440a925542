SELECT primary_diagnosis_code, primary_diagnosis_description, facility_name,
       count(*) AS admission_count,
       round(avg(length_of_stay_days * 10)) / 10 AS avg_los,
       round(round(stddev_samp(length_of_stay_days * 10), 9)) / 10 AS stddev_los,
       min(length_of_stay_days) AS min_los, max(length_of_stay_days) AS max_los,
       round(sum(total_charges::DECIMAL(18, 2)) * 100 / count(total_charges)) / 100 AS avg_charges
FROM encounters
WHERE encounter_type = 'Inpatient' AND length_of_stay_days > 0
GROUP BY ALL
