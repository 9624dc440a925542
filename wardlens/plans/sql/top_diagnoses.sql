SELECT row_number() OVER (ORDER BY count(*) DESC, primary_diagnosis_description)::INT AS position,
       primary_diagnosis_description, count(*) AS encounter_count
FROM encounters
GROUP BY primary_diagnosis_description
QUALIFY position <= 10
