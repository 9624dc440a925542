WITH nights AS (
    SELECT facility_id,
           unnest(generate_series(
               encounter_date,
               least(discharge_date - 1, (SELECT max(encounter_date) FROM encounters)),
               INTERVAL 1 DAY))::DATE AS census_date
    FROM encounters
    WHERE encounter_type = 'Inpatient' AND length_of_stay_days > 0
      AND encounter_date IS NOT NULL AND discharge_date IS NOT NULL
)
SELECT facility_id, census_date, count(*) AS census,
       CASE facility_id WHEN 'F01' THEN 650 WHEN 'F02' THEN 280 WHEN 'F03' THEN 180 END AS beds,
       census / beds AS occupancy
FROM nights
GROUP BY facility_id, census_date
