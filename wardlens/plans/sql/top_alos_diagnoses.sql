WITH per_facility AS (
    SELECT primary_diagnosis_description, count(*) AS stays, sum(length_of_stay_days) AS bed_days,
           round(avg(length_of_stay_days * 10)) AS mean_tenths
    FROM encounters
    WHERE encounter_type = 'Inpatient' AND length_of_stay_days > 0
    GROUP BY primary_diagnosis_code, primary_diagnosis_description, facility_name
), per_diagnosis AS (
    SELECT primary_diagnosis_description, sum(stays)::BIGINT AS total_admissions,
           round(avg(mean_tenths)) / 10 AS overall_avg_los,
           round(sum(bed_days) * 10 / sum(stays)) / 10 AS weighted_avg_los
    FROM per_facility
    GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY overall_avg_los DESC, primary_diagnosis_description)::INT
           AS position, *
FROM per_diagnosis
WHERE total_admissions >= 3
QUALIFY position <= 10
