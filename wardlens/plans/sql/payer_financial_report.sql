WITH totals AS (
    SELECT grouping(payer) = 1 AS is_total, payer, count(*) AS total_claims,
           count(*) FILTER (is_denied) AS denied_claims,
           coalesce(sum(claim_amount::DECIMAL(18, 2)), 0) AS billed,
           coalesce(sum(paid_amount::DECIMAL(18, 2)), 0) AS paid,
           coalesce(sum(claim_amount::DECIMAL(18, 2)) FILTER (is_denied), 0) AS lost
    FROM silver_claims
    GROUP BY ROLLUP (payer)
)
SELECT is_total, payer, total_claims, denied_claims,
       coalesce(round(denied_claims * 1000 / nullif(total_claims, 0)) / 10, 0) AS denial_rate_pct,
       billed::DOUBLE AS total_billed, paid::DOUBLE AS total_collected,
       coalesce(round(paid * 100000 / nullif(billed * 100, 0)) / 10, 0) AS collection_rate_pct,
       lost::DOUBLE AS revenue_lost_to_denials
FROM totals
