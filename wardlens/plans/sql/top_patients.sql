SELECT patient_id, first_name, last_name, count(*) AS total_encounters
FROM patients
JOIN encounters USING (patient_id)
GROUP BY patient_id, first_name, last_name
QUALIFY rank() OVER (ORDER BY count(*) DESC) <= 3
