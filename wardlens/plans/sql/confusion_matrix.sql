SELECT count(*) FILTER (flagged = 1 AND readmitted = 1) AS tp,
       count(*) FILTER (flagged = 1 AND readmitted = 0) AS fp,
       count(*) FILTER (flagged = 0 AND readmitted = 1) AS fn,
       count(*) FILTER (flagged = 0 AND readmitted = 0) AS tn
FROM chart_scored_stays
