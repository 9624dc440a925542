WITH chronic AS (
    SELECT patient_id, count(*) AS chronic_condition_count,
           max(condition_code LIKE 'E11%') AS has_diabetes,
           max(condition_code LIKE 'I50%') AS has_chf,
           max(condition_code LIKE 'J44%') AS has_copd,
           max(condition_code = 'I10') AS has_hypertension,
           max(condition_code LIKE 'N18%') AS has_ckd,
           max(condition_code LIKE 'F32%') AS has_depression,
           max(condition_code LIKE 'I25%') AS has_cad,
           max(condition_code LIKE 'E66%') AS has_obesity,
           has_diabetes::INT + has_chf::INT + has_copd::INT + has_hypertension::INT + has_ckd::INT
               AS comorbidity_cluster_count
    FROM conditions
    WHERE condition_type = 'Chronic'
    GROUP BY patient_id
), drugs AS (
    SELECT patient_id, count(DISTINCT medication_name) AS unique_medication_count,
           unique_medication_count >= 5 AS is_polypharmacy
    FROM medications
    GROUP BY patient_id
), features AS (
    SELECT e.encounter_id AS index_encounter_id, e.patient_id, age,
           gender IN ('Male', 'M') AS is_male, risk_score,
           insurance_type = 'Medicare' AS is_medicare, insurance_type = 'Medicaid' AS is_medicaid,
           insurance_type = 'Self-Pay' AS is_self_pay,
           p.patient_id IS NOT NULL AND coalesce(risk_score, 3) >= 3 AS is_high_risk,
           c.* EXCLUDE (patient_id), d.* EXCLUDE (patient_id)
    FROM encounters AS e
    LEFT JOIN patients AS p ON e.patient_id = p.patient_id
    LEFT JOIN chronic AS c ON e.patient_id = c.patient_id
    LEFT JOIN drugs AS d ON e.patient_id = d.patient_id
    WHERE encounter_type = 'Inpatient'
)
SELECT index_encounter_id, patient_id,
       coalesce(COLUMNS(* EXCLUDE (index_encounter_id, patient_id))::DOUBLE, 0)
FROM features
