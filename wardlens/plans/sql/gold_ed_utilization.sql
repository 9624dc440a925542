SELECT visits.*, first_name, last_name, age, insurance_type, risk_score
FROM (
    SELECT patient_id, encounter_year, count(*) AS ed_visit_count,
           count(DISTINCT facility_name) AS facilities_visited,
           sum(total_charges::DECIMAL(18, 2))::DOUBLE AS total_ed_charges,
           count(*) >= 4 AS is_frequent_flyer
    FROM silver_encounters
    WHERE encounter_type = 'ED'
    GROUP BY ALL
) AS visits
LEFT JOIN patients AS p ON visits.patient_id = p.patient_id
