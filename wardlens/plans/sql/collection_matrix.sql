WITH rates AS (
    SELECT facility_name, grouping(payer_type) = 1 AS is_all, payer_type,
           sum(paid_amount::DECIMAL(18, 2)) / nullif(sum(claim_amount::DECIMAL(18, 2)), 0) AS rate
    FROM gold_financial
    GROUP BY facility_name, ROLLUP (payer_type)
)
SELECT facility_name,
       coalesce(max(rate) FILTER (payer_type = 'Medicare'), 0) AS medicare,
       coalesce(max(rate) FILTER (payer_type = 'Medicaid'), 0) AS medicaid,
       coalesce(max(rate) FILTER (payer_type = 'Commercial'), 0) AS commercial,
       coalesce(max(rate) FILTER (payer_type = 'Self-Pay'), 0) AS self_pay,
       coalesce(max(rate) FILTER (is_all), 0) AS all_payers
FROM rates
GROUP BY facility_name
