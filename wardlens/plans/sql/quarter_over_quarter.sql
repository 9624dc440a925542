WITH quarterly AS (
    SELECT year(first_day)::INT AS encounter_year, quarter(first_day)::INT AS encounter_quarter,
           count(readmitted) AS index_admissions,
           coalesce(avg(readmitted), 0) AS readmission_rate,
           count(*) FILTER (encounter_type = 'ED') AS ed_visits
    FROM calendar_months
    LEFT JOIN encounter_outcomes USING (encounter_month)
    GROUP BY 1, 2
)
SELECT *,
       readmission_rate - lag(readmission_rate, 1) OVER quarters AS rate_change_qoq,
       readmission_rate - lag(readmission_rate, 4) OVER quarters AS rate_change_yoy,
       ed_visits / nullif(lag(ed_visits, 1) OVER quarters, 0) - 1 AS ed_growth_qoq,
       ed_visits / nullif(lag(ed_visits, 4) OVER quarters, 0) - 1 AS ed_growth_yoy
FROM quarterly
WINDOW quarters AS (ORDER BY encounter_year, encounter_quarter)
