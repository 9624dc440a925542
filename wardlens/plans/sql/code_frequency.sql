SELECT row_number() OVER (ORDER BY count(*) DESC, icd10_code)::INT AS position, icd10_code,
       count(*) AS suggestion_count
FROM (SELECT unnest(suggested_icd10_codes) AS icd10_code FROM note_insights)
GROUP BY icd10_code
QUALIFY position <= 15
