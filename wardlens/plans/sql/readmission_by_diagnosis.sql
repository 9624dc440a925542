SELECT row_number() OVER (ORDER BY readmission_rate_pct DESC, index_diagnosis)::INT AS position, *
FROM (
    SELECT index_diagnosis, count(*) AS total_admissions,
           count(*) FILTER (was_readmitted) AS readmissions,
           round(readmissions * 1000 / total_admissions) / 10 AS readmission_rate_pct
    FROM gold_readmissions
    GROUP BY index_diagnosis
)
WHERE total_admissions >= 5
QUALIFY position <= 15
