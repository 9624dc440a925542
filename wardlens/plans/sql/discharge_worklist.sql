SELECT date_trunc('week', index_discharge_date)::DATE AS week_start, index_facility,
       row_number() OVER (
           PARTITION BY week_start, index_facility ORDER BY score DESC, index_encounter_id)::INT
           AS position,
       index_encounter_id, patient_id, first_name, last_name, index_discharge_date,
       index_diagnosis, score AS readmission_risk_score
FROM chart_scored_stays
WHERE score > 0.5 AND index_discharge_date IS NOT NULL
