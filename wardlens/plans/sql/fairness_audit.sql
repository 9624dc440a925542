SELECT attribute, group_value, count(*) AS stay_count, avg(readmitted) AS readmission_rate,
       avg(flagged) AS flagged_rate,
       avg(flagged) FILTER (readmitted = 0) AS false_positive_rate,
       avg(1 - flagged) FILTER (readmitted = 1) AS false_negative_rate
FROM chart_scored_stays
UNPIVOT INCLUDE NULLS (group_value FOR attribute IN (race, gender, age_group, insurance_type))
GROUP BY ALL
