WITH stays AS (
    SELECT risk_score, readmitted,
           rank() OVER (ORDER BY risk_score)
               + (count(*) OVER (PARTITION BY risk_score) - 1) / 2 AS mid_rank
    FROM chart_scored_stays
), mann_whitney AS (
    SELECT sum(readmitted) AS positives, sum(1 - readmitted) AS negatives,
           (sum(mid_rank * readmitted) - positives * (positives + 1) / 2)
               / nullif(positives * negatives, 0) AS roc_auc
    FROM stays
), counts AS (
    SELECT DISTINCT risk_score AS threshold,
           (sum(readmitted) OVER (ORDER BY risk_score DESC))::BIGINT AS tp,
           (sum(1 - readmitted) OVER (ORDER BY risk_score DESC))::BIGINT AS fp
    FROM stays
), points AS (
    SELECT *, tp / nullif(max(tp) OVER (), 0) AS tpr, fp / nullif(max(fp) OVER (), 0) AS fpr,
           tp / (tp + fp) AS ppv
    FROM counts
), steps AS (
    SELECT (tpr - lag(tpr, 1, 0) OVER (ORDER BY threshold DESC)) * ppv AS area FROM points
)
SELECT *, (SELECT roc_auc FROM mann_whitney) AS roc_auc,
       (SELECT sum(area) FROM steps) AS average_precision
FROM points
