SELECT count(*) AS total_admissions, count(*) FILTER (was_readmitted) AS readmissions,
       coalesce(round(readmissions * 1000 / nullif(total_admissions, 0)) / 10, 0)
           AS readmission_rate_pct
FROM gold_readmissions
