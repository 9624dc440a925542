SELECT encounter_month, count(*) AS total_encounters,
       count(*) FILTER (encounter_type = 'ED') AS ed_visits,
       count(*) FILTER (encounter_type = 'Inpatient') AS inpatient,
       count(*) FILTER (encounter_type = 'Outpatient') AS outpatient
FROM silver_encounters
GROUP BY encounter_month
