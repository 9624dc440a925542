-- Every day that a prescription covers, up to the last whole day of the sample tables.
SELECT *, unnest(generate_series(
           start_date, least(end_date, DATE '2026-03-31'), INTERVAL 1 DAY))::DATE AS day
FROM silver_medications
WHERE patient_id IS NOT NULL AND (end_date IS NOT NULL OR status = 'Active')
