WITH signs AS (
    SELECT encounter_id, count(*) AS vitals_reading_count,
           count(*) FILTER (is_sirs_positive) AS sirs_positive_count,
           avg(heart_rate) AS avg_heart_rate, avg(temperature_f) AS avg_temperature,
           avg(respiratory_rate) AS avg_respiratory_rate, avg(spo2_percent) AS avg_spo2,
           max(pain_level) AS max_pain_level, max(heart_rate) AS max_heart_rate,
           min(spo2_percent) AS min_spo2
    FROM silver_vitals
    GROUP BY encounter_id
), bills AS (
    SELECT encounter_id, sum(claim_amount::DECIMAL(18, 2)) AS claim_total_amount,
           avg(payment_ratio) AS avg_payment_ratio,
           count(*) FILTER (is_denied) AS denied_claims_count,
           avg(days_to_payment) AS avg_days_to_payment
    FROM silver_claims
    GROUP BY encounter_id
), features AS (
    SELECT e.encounter_id AS index_encounter_id, patient_id, length_of_stay_days AS index_los,
           s.* EXCLUDE (encounter_id), b.* EXCLUDE (encounter_id),
           isodow(discharge_date) >= 6 AS is_weekend_discharge,
           month(discharge_date) AS discharge_month, quarter(discharge_date) AS discharge_quarter,
           discharge_disposition IN ('Skilled Nursing Facility', 'SNF') AS is_snf_discharge,
           discharge_disposition IN ('Home with Home Health', 'Home Health')
               AS is_home_health_discharge
    FROM encounters AS e
    LEFT JOIN signs AS s ON e.encounter_id = s.encounter_id
    LEFT JOIN bills AS b ON e.encounter_id = b.encounter_id
    WHERE encounter_type = 'Inpatient'
)
SELECT index_encounter_id, patient_id,
       coalesce(COLUMNS(* EXCLUDE (index_encounter_id, patient_id))::DOUBLE, 0)
FROM features
