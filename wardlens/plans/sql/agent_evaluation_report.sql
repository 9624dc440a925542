SELECT runs.*, coalesce(recall, 0) AS judge_tpr, coalesce(fpr, 0) AS judge_fpr,
       coalesce(accuracy, 0) AS judge_accuracy,
       least(greatest(if(recall > fpr, (pass_rate - fpr) / (recall - fpr), pass_rate), 0), 1)
           AS adjusted_rate,
       greatest(adjusted_rate - (1 - judge_accuracy), 0) AS lower_bound,
       least(adjusted_rate + (1 - judge_accuracy), 1) AS upper_bound,
       coalesce(reliability, 'low') AS reliability
FROM (
    SELECT evaluation_id, count(*) AS questions, count(*) FILTER (outcome = 'passed') AS passed,
           count(*) FILTER (outcome = 'failed') AS failed,
           count(*) FILTER (outcome = 'unclear') AS unclear, passed / questions AS pass_rate
    FROM question_outcomes
    GROUP BY evaluation_id
) AS runs
LEFT JOIN judge_calibration AS c ON runs.evaluation_id = c.evaluation_id
