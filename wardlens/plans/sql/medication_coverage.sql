WITH covered AS (
    SELECT DISTINCT patient_id, medication_class, day FROM prescription_days
), gaps AS (
    SELECT *, day - lag(day) OVER (PARTITION BY patient_id, medication_class ORDER BY day) - 1 AS gap
    FROM covered
)
SELECT patient_id, medication_class, min(day) AS therapy_start, max(day) AS therapy_end,
       count(*) AS days_covered, coalesce(max(gap), 0)::INT AS longest_gap_days,
       days_covered / (therapy_end - therapy_start + 1) AS proportion_covered,
       proportion_covered >= 0.8 AS is_adherent
FROM gaps
GROUP BY patient_id, medication_class
