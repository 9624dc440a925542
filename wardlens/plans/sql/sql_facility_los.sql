SELECT facility_name, avg(length_of_stay_days) AS avg_los
FROM encounters
WHERE encounter_type = 'Inpatient'
GROUP BY facility_name
