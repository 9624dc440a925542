SELECT * REPLACE (
           CASE WHEN claim_date ~ '\d{4}-\d\d-\d\d' THEN try_cast(claim_date AS DATE) END
               AS claim_date),
       CASE WHEN claim_amount > 0
            THEN round(paid_amount::DECIMAL(24, 2) * 1000000
                       / (claim_amount::DECIMAL(24, 2) * 100)) / 10000
            ELSE 0 END AS payment_ratio,
       claim_status IS NOT DISTINCT FROM 'Denied' AS is_denied
FROM claims
