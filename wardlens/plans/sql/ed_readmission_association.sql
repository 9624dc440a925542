WITH stays AS (
    SELECT patient_id, was_readmitted::INT AS readmitted,
           (SELECT count(*) FROM encounters AS e
            WHERE e.patient_id = r.patient_id AND encounter_type = 'ED') AS ed_visit_count
    FROM gold_readmissions AS r
    WHERE patient_id IS NOT NULL
)
SELECT ed_visit_count, count(DISTINCT patient_id) AS patient_count, count(*) AS stay_count,
       sum(readmitted)::BIGINT AS readmissions, avg(readmitted) AS readmission_rate,
       (SELECT nullif(corr(ed_visit_count, readmitted), 'NaN') FROM stays) AS correlation
FROM stays
GROUP BY ed_visit_count
