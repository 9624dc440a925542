-- Every encounter with its readmission outcome, if it is a stay, and the totals of its claims.
SELECT e.*, was_readmitted::INT AS readmitted, days_to_readmission,
       CASE WHEN encounter_type = 'Inpatient' AND length_of_stay_days > 0
            THEN length_of_stay_days END AS nights,
       coalesce(claim_count, 0) AS claim_count, coalesce(denied_count, 0) AS denied_count,
       coalesce(billed, 0) AS billed, coalesce(paid, 0) AS paid
FROM gold_encounter_summary AS e
LEFT JOIN gold_readmissions ON e.encounter_id = index_encounter_id
LEFT JOIN (
    SELECT encounter_id, count(*) AS claim_count,
           count(*) FILTER (claim_status = 'Denied') AS denied_count,
           sum(claim_amount::DECIMAL(18, 2)) AS billed, sum(paid_amount::DECIMAL(18, 2)) AS paid
    FROM claims
    GROUP BY encounter_id
) AS c ON e.encounter_id = c.encounter_id
