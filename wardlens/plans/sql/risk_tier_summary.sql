SELECT CASE WHEN exact_score <= 0.2 THEN 'Low' WHEN exact_score <= 0.5 THEN 'Medium'
            ELSE 'High' END AS risk_tier,
       count(*) AS stay_count, round(sum(exact_score) * 1000 / count(*)) / 1000 AS avg_risk_score,
       sum(readmitted)::BIGINT AS actual_readmissions
FROM chart_scored_stays
GROUP BY risk_tier
