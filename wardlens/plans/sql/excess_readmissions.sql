SELECT index_facility AS facility_name, count(*) AS index_admissions,
       count(*) FILTER (was_readmitted) AS readmissions, sum(chance) AS expected_readmissions,
       readmissions / nullif(expected_readmissions, 0) AS excess_ratio
FROM (
    SELECT index_facility, was_readmitted,
           avg(was_readmitted::INT) OVER (
               PARTITION BY index_diagnosis_code, age_group, risk_category, multimorbidity) AS chance
    FROM gold_readmissions
    LEFT JOIN gold_population_health USING (patient_id)
)
GROUP BY index_facility
