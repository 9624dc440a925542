WITH stays AS (
    SELECT encounter_id AS stay_id, patient_id, discharge_date
    FROM encounters
    WHERE encounter_type = 'Inpatient'
), chronic AS (
    SELECT stay_id, count(*) AS chronic_condition_count,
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
    FROM stays
    JOIN silver_conditions USING (patient_id)
    WHERE condition_type = 'Chronic' AND date_diagnosed <= discharge_date
    GROUP BY stay_id
), drugs AS (
    SELECT stay_id, count(DISTINCT medication_name) AS unique_medication_count,
           unique_medication_count >= 5 AS is_polypharmacy
    FROM stays
    JOIN silver_medications USING (patient_id)
    WHERE start_date <= discharge_date
    GROUP BY stay_id
), signs AS (
    SELECT stay_id, count(*) AS vitals_reading_count,
           count(*) FILTER (is_sirs_positive) AS sirs_positive_count,
           avg(heart_rate) AS avg_heart_rate, avg(temperature_f) AS avg_temperature,
           avg(respiratory_rate) AS avg_respiratory_rate, avg(spo2_percent) AS avg_spo2,
           max(pain_level) AS max_pain_level, max(heart_rate) AS max_heart_rate,
           min(spo2_percent) AS min_spo2
    FROM stays
    JOIN silver_vitals ON stay_id = encounter_id
    WHERE reading_time::DATE <= discharge_date
    GROUP BY stay_id
), features AS (
    SELECT age, is_male, risk_score, is_medicare, is_medicaid, is_self_pay, is_high_risk,
           c.* EXCLUDE (stay_id),
           prior_encounters_12m, prior_admissions_12m, prior_ed_visits_12m, prior_outpatient_12m,
           prior_total_charges_12m, prior_avg_los, index_los,
           s.* EXCLUDE (stay_id),
           is_weekend_discharge, discharge_month, discharge_quarter, is_snf_discharge,
           is_home_health_discharge,
           d.* EXCLUDE (stay_id),
           label, index_encounter_id, patient_id
    FROM readmission_training_table
    LEFT JOIN chronic AS c ON index_encounter_id = c.stay_id
    LEFT JOIN drugs AS d ON index_encounter_id = d.stay_id
    LEFT JOIN signs AS s ON index_encounter_id = s.stay_id
)
SELECT coalesce(COLUMNS(* EXCLUDE (label, index_encounter_id, patient_id))::DOUBLE, 0),
       label, index_encounter_id, patient_id
FROM features
