-- The stays of assessed patients, with the intake score as their readmission score.
SELECT *, was_readmitted::INT AS readmitted, (risk_score >= 3)::INT AS flagged,
       least(greatest(risk_score / 5, 0), 1) AS score,
       least(greatest(risk_score::DECIMAL(18, 9) * 0.2, 0), 1) AS exact_score
FROM gold_readmissions
JOIN silver_patients USING (patient_id)
WHERE risk_score IS NOT NULL
