WITH quarterly AS (
    SELECT facility_name, encounter_year, encounter_quarter,
           date_trunc('quarter', encounter_date) AS first_day,
           coalesce(avg(readmitted), 0) AS readmission_rate,
           avg(nights) AS avg_los,
           coalesce(sum(denied_count) / nullif(sum(claim_count), 0), 0) AS denial_rate,
           coalesce(sum(paid) * 100 / nullif(sum(billed) * 100, 0), 0) AS collection_rate,
           count(*) FILTER (encounter_type = 'ED') AS ed_visits
    FROM encounter_outcomes
    WHERE encounter_date IS NOT NULL
    GROUP BY ALL
), with_growth AS (
    SELECT q.*, (q.ed_visits - p.ed_visits) / nullif(p.ed_visits, 0) AS ed_growth
    FROM quarterly AS q
    LEFT JOIN quarterly AS p ON q.facility_name IS NOT DISTINCT FROM p.facility_name
                            AND q.first_day = p.first_day + INTERVAL 3 MONTH
), bands (kpi, low, high, below, above) AS (
    VALUES ('readmission_rate', 0.12, 0.15, 'green', 'red'), ('avg_los', 4, 6, 'green', 'red'),
           ('denial_rate', 0.10, 0.15, 'green', 'red'), ('ed_growth', 0.05, 0.10, 'green', 'red'),
           ('collection_rate', 0.70, 0.85, 'red', 'green')
)
SELECT facility_name, encounter_year, encounter_quarter, kpi, kpi_value,
       CASE WHEN kpi_value < low THEN below WHEN kpi_value > high THEN above
            WHEN kpi_value BETWEEN low AND high THEN 'yellow' END AS status
FROM with_growth UNPIVOT INCLUDE NULLS (
    kpi_value FOR kpi IN (readmission_rate, avg_los, denial_rate, ed_growth, collection_rate))
JOIN bands USING (kpi)
