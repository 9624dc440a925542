SELECT p.* EXCLUDE (index_encounter_id, patient_id, unique_medication_count, is_polypharmacy),
       u.* EXCLUDE (index_encounter_id, patient_id),
       s.* EXCLUDE (index_encounter_id, patient_id),
       unique_medication_count, is_polypharmacy,
       was_readmitted::INT AS label, r.index_encounter_id, r.patient_id
FROM gold_readmissions AS r
JOIN features_patient AS p ON r.index_encounter_id = p.index_encounter_id
JOIN features_prior_utilization AS u ON r.index_encounter_id = u.index_encounter_id
JOIN features_stay AS s ON r.index_encounter_id = s.index_encounter_id
