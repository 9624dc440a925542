SELECT *, coalesce(tp / nullif(tp + fp, 0), 0) AS judge_precision,
       coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
       coalesce(2 * judge_precision * recall / nullif(judge_precision + recall, 0), 0) AS f1,
       coalesce(fp / nullif(fp + tn, 0), 0) AS fpr,
       (tp + tn) / case_count AS accuracy,
       CASE WHEN accuracy >= 0.9 THEN 'high' WHEN accuracy >= 0.75 THEN 'moderate' ELSE 'low' END
           AS reliability
FROM (
    SELECT evaluation_id, count(*) AS case_count,
           count(*) FILTER (expected_verdict = 'yes' AND judge_verdict = 'yes') AS tp,
           count(*) FILTER (expected_verdict = 'no' AND judge_verdict = 'yes') AS fp,
           count(*) FILTER (expected_verdict = 'yes' AND judge_verdict = 'no') AS fn,
           count(*) FILTER (expected_verdict = 'no' AND judge_verdict = 'no') AS tn
    FROM judge_verdicts
    GROUP BY evaluation_id
)
