WITH runs AS (
    SELECT agent_name, evaluation_id, avg((outcome = 'passed')::INT) AS pass_rate,
           lag(evaluation_id) OVER in_order AS previous_evaluation_id,
           pass_rate - lag(pass_rate) OVER in_order AS pass_rate_change
    FROM question_outcomes
    GROUP BY agent_name, evaluation_id
    WINDOW in_order AS (PARTITION BY agent_name ORDER BY min(run_at), evaluation_id)
), questions AS (
    SELECT agent_name, evaluation_id, question, bool_and(outcome = 'passed') AS passes
    FROM question_outcomes
    GROUP BY ALL
)
SELECT r.*,
       if(r.previous_evaluation_id IS NULL, NULL, count(*) FILTER (old.passes AND NOT new.passes))
           AS regressed,
       if(r.previous_evaluation_id IS NULL, NULL, count(*) FILTER (new.passes AND NOT old.passes))
           AS improved
FROM runs AS r
JOIN questions AS new ON r.agent_name = new.agent_name AND r.evaluation_id = new.evaluation_id
LEFT JOIN questions AS old ON r.agent_name = old.agent_name AND new.question = old.question
                          AND r.previous_evaluation_id = old.evaluation_id
GROUP BY r.agent_name, r.evaluation_id, r.pass_rate, r.previous_evaluation_id, r.pass_rate_change
