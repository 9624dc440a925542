WITH RECURSIVE stays AS (
    SELECT index_encounter_id AS id, r.patient_id, index_admission_date AS admitted,
           CASE WHEN readmit_date > index_admission_date THEN readmit_encounter_id END AS next_id,
           coalesce(total_charges, 0)::DECIMAL(38, 2) AS charges
    FROM gold_readmissions AS r
    JOIN encounters ON index_encounter_id = encounter_id
), walks AS (
    SELECT id AS start_id, patient_id, id, admitted, next_id, 0 AS links, charges FROM stays
    UNION ALL
    SELECT w.start_id, w.patient_id, s.id, s.admitted, s.next_id, w.links + 1, w.charges + s.charges
    FROM walks AS w
    JOIN stays AS s ON w.next_id = s.id
)
SELECT start_id AS index_encounter_id, patient_id, id AS final_encounter_id,
       admitted AS final_admission_date, links AS later_readmissions,
       charges::DOUBLE AS chain_charges
FROM walks
WHERE next_id IS NULL
