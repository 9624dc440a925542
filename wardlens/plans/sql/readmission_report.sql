SELECT CASE WHEN grouping(index_diagnosis) = 0 THEN 'diagnosis'
            WHEN grouping(index_facility) = 0 THEN 'facility'
            WHEN grouping(index_disposition) = 0 THEN 'disposition'
            WHEN grouping(index_provider) = 0 THEN 'provider'
            ELSE 'overall' END AS breakdown,
       coalesce(index_diagnosis, index_facility, index_disposition, index_provider) AS group_value,
       count(*) AS total_index_admissions,
       count(*) FILTER (was_readmitted) AS total_readmissions,
       coalesce(avg(was_readmitted::INT), 0) AS readmission_ratio
FROM gold_readmissions
GROUP BY GROUPING SETS ((), index_diagnosis, index_facility, index_disposition, index_provider)
