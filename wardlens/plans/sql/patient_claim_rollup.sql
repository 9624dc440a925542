SELECT patient_id, count(*) AS total_claims,
       count(*) FILTER (claim_status = 'Denied') AS denied_claims,
       sum(claim_amount::DECIMAL(18, 2))::DOUBLE AS total_billed,
       sum(paid_amount::DECIMAL(18, 2))::DOUBLE AS total_paid
FROM claims
WHERE encounter_id IN (SELECT encounter_id FROM encounters)
GROUP BY patient_id
