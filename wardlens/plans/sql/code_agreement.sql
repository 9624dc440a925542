WITH coded AS (
    SELECT note_id, primary_diagnosis_code AS recorded, suggested_icd10_details
    FROM clinical_notes
    JOIN encounters USING (encounter_id)
    JOIN note_insights USING (note_id)
    WHERE primary_diagnosis_code IS NOT NULL
), suggestions AS (
    SELECT DISTINCT note_id, recorded, detail.code,
           unnest([lower(detail.confidence), 'all']) AS confidence
    FROM (SELECT *, unnest(suggested_icd10_details) AS detail FROM coded)
), counts AS (
    SELECT confidence, (SELECT count(*) FROM coded) AS coded_notes, count(code) AS suggested,
           count(*) FILTER (code = recorded) AS matched
    FROM (VALUES ('high'), ('medium'), ('low'), ('all')) AS levels (confidence)
    LEFT JOIN suggestions USING (confidence)
    GROUP BY confidence
)
SELECT *, coalesce(matched / nullif(suggested, 0), 0) AS code_precision,
       coalesce(matched / nullif(coded_notes, 0), 0) AS code_recall
FROM counts
