WITH payers AS (
    SELECT encounter_id, first(payer ORDER BY claim_id) AS payer FROM claims GROUP BY encounter_id
), visits AS (
    SELECT e.*, p.payer, p.encounter_id IS NOT NULL AS is_billed
    FROM encounters AS e LEFT JOIN payers AS p USING (encounter_id)
), entries AS (
    SELECT facility_name, department, payer, 1 AS visit, is_billed, NULL AS claim_status,
           coalesce(total_charges, 0)::DECIMAL(18, 2) AS charged, 0 AS billed, 0 AS paid
    FROM visits
    UNION ALL
    SELECT v.facility_name, v.department, if(v.encounter_id IS NULL, c.payer, v.payer), 0, true,
           claim_status, 0, coalesce(claim_amount, 0)::DECIMAL(18, 2),
           coalesce(paid_amount, 0)::DECIMAL(18, 2)
    FROM claims AS c LEFT JOIN visits AS v ON c.encounter_id = v.encounter_id
)
SELECT facility_name, department, payer, sum(visit)::BIGINT AS encounter_count,
       sum(charged)::DOUBLE AS total_charges, sum(paid)::DOUBLE AS total_paid,
       sum(charged - paid)::DOUBLE AS leakage,
       sum(if(is_billed, 0, charged))::DOUBLE AS unbilled_charges,
       sum(if(is_billed, charged - billed, 0))::DOUBLE AS billing_difference,
       sum(if(claim_status = 'Denied', billed - paid, 0))::DOUBLE AS denied_balance,
       sum(if(claim_status = 'Denied', 0, billed - paid))::DOUBLE AS other_balance,
       rank() OVER (PARTITION BY facility_name ORDER BY sum(charged - paid) DESC)::INT
           AS leakage_rank
FROM entries
GROUP BY facility_name, department, payer
