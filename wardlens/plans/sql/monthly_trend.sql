SELECT *, avg(inpatient) OVER (ORDER BY encounter_month ROWS 2 PRECEDING) AS inpatient_3m_avg
FROM (
    SELECT encounter_month, count(encounter_id) AS total_encounters,
           count(*) FILTER (encounter_type = 'ED') AS ed_visits,
           count(*) FILTER (encounter_type = 'Inpatient') AS inpatient,
           count(*) FILTER (encounter_type = 'Outpatient') AS outpatient,
           coalesce(avg(readmitted), 0) AS readmission_rate,
           avg(nights) AS avg_los,
           coalesce(sum(paid), 0)::DOUBLE AS revenue,
           coalesce(sum(paid) / nullif(sum(billed), 0), 0) AS collection_rate
    FROM calendar_months
    LEFT JOIN encounter_outcomes USING (encounter_month)
    GROUP BY encounter_month
)
