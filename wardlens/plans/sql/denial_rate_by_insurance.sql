SELECT insurance_type, avg(is_denied::INT) AS denial_rate
FROM silver_claims
LEFT JOIN gold_encounter_summary USING (encounter_id)
GROUP BY insurance_type
