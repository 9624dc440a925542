SELECT CASE WHEN grouping(encounter_month) = 0 THEN 'month_type'
            WHEN grouping(facility_name) = 0 THEN 'facility_type'
            WHEN grouping(day_of_week) = 0 THEN 'weekday'
            ELSE 'overall' END AS breakdown,
       encounter_month, facility_name, encounter_type, day_of_week,
       count(*) AS total_encounters,
       count(*) FILTER (encounter_type = 'ED') AS ed_visits,
       count(*) FILTER (encounter_type = 'Inpatient') AS inpatient_admissions,
       avg(length_of_stay_days) FILTER (encounter_type = 'Inpatient' AND length_of_stay_days > 0)
           AS avg_length_of_stay
FROM silver_encounters
GROUP BY GROUPING SETS (
    (), (encounter_month, encounter_type), (facility_name, encounter_type), (day_of_week))
