WITH drugs AS (
    SELECT medication_name,
           first(preferred_name ORDER BY len(string_split(phrase, ' ')) DESC, term_id) AS drug
    FROM (SELECT DISTINCT medication_name FROM medications) JOIN term_phrases ON contains(
        ' ' || lower(array_to_string(regexp_extract_all(medication_name, '[\p{L}\p{N}]+'), ' '))
            || ' ', phrase)
    WHERE term_kind = 'medication'
    GROUP BY medication_name
), taken AS (
    SELECT DISTINCT patient_id, drug, day FROM prescription_days JOIN drugs USING (medication_name)
)
SELECT a.drug AS drug_a, b.drug AS drug_b, count(DISTINCT patient_id) AS patient_count,
       count(*) AS patient_days, count(*) FILTER (day = DATE '2026-03-31') AS current_patients
FROM taken AS a JOIN taken AS b USING (patient_id, day)
WHERE a.drug < b.drug
GROUP BY ALL
