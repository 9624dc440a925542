WITH worst AS (
    SELECT index_facility, avg(was_readmitted::INT) AS facility_rate
    FROM gold_readmissions
    WHERE index_facility IS NOT NULL
    GROUP BY index_facility
    QUALIFY rank() OVER (ORDER BY facility_rate DESC) = 1
), diagnoses AS (
    SELECT index_facility, facility_rate, index_diagnosis, count(*) AS total_admissions,
           count(*) FILTER (was_readmitted) AS readmissions
    FROM gold_readmissions
    JOIN worst USING (index_facility)
    GROUP BY ALL
)
SELECT index_facility AS facility_name,
       row_number() OVER (
           PARTITION BY index_facility ORDER BY readmissions DESC, index_diagnosis)::INT
           AS position,
       index_diagnosis, total_admissions, readmissions, facility_rate
FROM diagnoses
WHERE readmissions > 0
QUALIFY position <= 5
