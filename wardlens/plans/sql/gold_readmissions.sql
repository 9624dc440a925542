SELECT stay.encounter_id AS index_encounter_id, stay.patient_id,
       stay.encounter_date AS index_admission_date, stay.discharge_date AS index_discharge_date,
       stay.primary_diagnosis_code AS index_diagnosis_code,
       stay.primary_diagnosis_description AS index_diagnosis,
       stay.facility_name AS index_facility, stay.attending_provider AS index_provider,
       stay.length_of_stay_days AS index_los, stay.discharge_disposition AS index_disposition,
       pair.readmit_encounter_id, pair.readmit_date,
       pair.readmit_date IS NOT NULL AS was_readmitted,
       (pair.readmit_date - stay.discharge_date)::INT AS days_to_readmission
FROM encounters AS stay
LEFT JOIN (
    SELECT a.encounter_id, b.encounter_id AS readmit_encounter_id, b.encounter_date AS readmit_date
    FROM encounters AS a
    JOIN encounters AS b ON a.patient_id = b.patient_id AND a.encounter_id <> b.encounter_id
    WHERE a.encounter_type = 'Inpatient' AND b.encounter_type = 'Inpatient'
      AND b.encounter_date - a.discharge_date BETWEEN 1 AND 30
      AND a.discharge_disposition NOT IN ('Expired', 'Against Medical Advice')
    QUALIFY row_number() OVER (
        PARTITION BY a.encounter_id ORDER BY b.encounter_date, b.encounter_id) = 1
) AS pair USING (encounter_id)
WHERE stay.encounter_type = 'Inpatient'
