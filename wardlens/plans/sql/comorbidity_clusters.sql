WITH RECURSIVE diseases AS (
    SELECT *, count(*) OVER (PARTITION BY disease) / (SELECT count(*) FROM patients) AS share
    FROM (
        SELECT DISTINCT patient_id, condition_category AS disease
        FROM silver_conditions JOIN patients USING (patient_id)
        WHERE condition_type = 'Chronic' AND condition_category <> 'Other')
), subsets AS (
    SELECT patient_id, [disease] AS members, share AS expected FROM diseases
    UNION ALL
    SELECT patient_id, list_append(members, disease), expected * share
    FROM subsets JOIN diseases USING (patient_id) WHERE disease > members[-1]
), charged AS (
    SELECT patient_id, sum(total_charges::DECIMAL(18, 2)) AS charges FROM encounters GROUP BY ALL
), admitted AS (
    SELECT patient_id, count(*) AS stays, count(*) FILTER (was_readmitted) AS readmitted
    FROM gold_readmissions GROUP BY ALL
)
SELECT array_to_string(members, ' + ') AS cluster, len(members)::INT AS disease_count,
       count(*) AS patient_count, count(*) / (SELECT count(*) FROM patients) AS prevalence,
       count(*) / (SELECT count(*) FROM patients) / min(expected) AS lift,
       coalesce(sum(charges), 0) / count(*) AS charges_per_patient,
       coalesce(sum(stays), 0)::BIGINT AS stay_count,
       sum(readmitted) / sum(stays) AS readmission_rate
FROM subsets LEFT JOIN charged USING (patient_id) LEFT JOIN admitted USING (patient_id)
GROUP BY members
