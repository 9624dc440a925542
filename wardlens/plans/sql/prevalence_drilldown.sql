SELECT grouping(age_group, gender, insurance_type)::INT AS rollup_level,
       age_group, gender, insurance_type, count(*) AS patient_count,
       count(*) FILTER (has_diabetes) AS diabetes,
       count(*) FILTER (has_heart_failure) AS heart_failure,
       count(*) FILTER (has_copd) AS copd,
       count(*) FILTER (has_hypertension) AS hypertension,
       count(*) FILTER (has_ckd) AS ckd,
       avg((chronic_condition_count = 0)::INT) AS share_none,
       avg((chronic_condition_count IN (1, 2))::INT) AS share_moderate,
       avg((chronic_condition_count >= 3)::INT) AS share_high
FROM gold_population_health
GROUP BY CUBE (age_group, gender, insurance_type)
HAVING count(*) > 0
