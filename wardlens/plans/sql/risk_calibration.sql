SELECT least(floor(exact_score * 10), 9)::INT AS score_bin, count(*) AS stay_count,
       sum(readmitted)::BIGINT AS readmissions, avg(score) AS predicted_rate,
       avg(readmitted) AS observed_rate
FROM chart_scored_stays
GROUP BY score_bin
