WITH counts AS (
    SELECT 'readmitted' AS class_name, count(*) FILTER (readmitted = 1) AS support,
           count(*) FILTER (flagged = 1) AS predicted,
           count(*) FILTER (readmitted = 1 AND flagged = 1) AS correct
    FROM chart_scored_stays
    UNION ALL
    SELECT 'not_readmitted', count(*) FILTER (readmitted = 0), count(*) FILTER (flagged = 0),
           count(*) FILTER (readmitted = 0 AND flagged = 0)
    FROM chart_scored_stays
), classes AS (
    SELECT *, coalesce(correct / nullif(predicted, 0), 0) AS class_precision,
           coalesce(correct / nullif(support, 0), 0) AS class_recall,
           coalesce(2 * class_precision * class_recall / nullif(class_precision + class_recall, 0),
                    0) AS f1
    FROM counts
), means AS (
    SELECT mean_name, sum(COLUMNS(['support', 'predicted', 'correct']))::BIGINT,
           coalesce(sum(weight * COLUMNS(['class_precision', 'class_recall', 'f1']))
                    / nullif(sum(weight), 0), 0)
    FROM (
        SELECT *, unnest(['macro_avg', 'weighted_avg']) AS mean_name, unnest([1, support]) AS weight
        FROM classes
    )
    GROUP BY mean_name
)
SELECT *, (SELECT coalesce(avg((readmitted = flagged)::INT), 0) FROM chart_scored_stays) AS accuracy
FROM (SELECT * FROM classes UNION ALL SELECT * FROM means)
