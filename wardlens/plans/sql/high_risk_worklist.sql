SELECT row_number() OVER (ORDER BY score DESC, index_encounter_id)::INT AS position,
       index_encounter_id, patient_id, score AS readmission_risk_score,
       readmitted AS actual_readmission
FROM chart_scored_stays
WHERE score > 0.5
QUALIFY position <= 10
