SELECT payer, strftime(claim_date, '%Y-%m') AS claim_month, count(*) AS total_claims,
       sum(coalesce(claim_amount, 0)::DECIMAL(18, 2))::DOUBLE AS total_billed,
       sum(coalesce(paid_amount, 0)::DECIMAL(18, 2))::DOUBLE AS total_paid,
       round(total_billed - total_paid, 2) AS payment_gap,
       count(*) FILTER (claim_status IN ('Paid', 'Paid on Appeal')) AS paid_claims,
       avg(days_to_payment) FILTER (claim_status IN ('Paid', 'Paid on Appeal'))
           AS avg_days_to_payment
FROM silver_claims
GROUP BY payer, claim_month
