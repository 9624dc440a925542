SELECT patient_id, first_name, last_name,
       CASE WHEN date_of_birth ~ '\d{4}-\d\d-\d\d' THEN try_cast(date_of_birth AS DATE) END
           AS date_of_birth,
       age,
       CASE WHEN age < 30 THEN '18-29' WHEN age < 45 THEN '30-44' WHEN age < 60 THEN '45-59'
            WHEN age < 75 THEN '60-74' ELSE '75+' END AS age_group,
       gender, race, zip_code, city, state, insurance_type, primary_care_provider, risk_score,
       CASE WHEN risk_score < 1.5 THEN 'Low' WHEN risk_score < 3 THEN 'Medium' ELSE 'High' END
           AS risk_category
FROM patients
