WITH facility_months AS (
    SELECT facility_name, unnest((SELECT list(encounter_month) FROM calendar_months)) AS month
    FROM (SELECT DISTINCT facility_name FROM encounters WHERE encounter_date IS NOT NULL)
), counts AS (
    SELECT f.facility_name, m.month_number, count(e.encounter_id) AS visits
    FROM facility_months AS f
    JOIN calendar_months AS m ON f.month = m.encounter_month
    LEFT JOIN silver_encounters AS e ON f.facility_name IS NOT DISTINCT FROM e.facility_name
                                    AND f.month = e.encounter_month
    GROUP BY ALL
), lines AS (
    SELECT facility_name, max(month_number) AS last_number,
           if(count(*) = 1, 0, regr_slope(visits, month_number)) AS slope,
           if(count(*) = 1, max(visits), regr_intercept(visits, month_number)) AS intercept,
           unnest([1, 2, 3]) AS ahead
    FROM counts
    GROUP BY facility_name
)
SELECT facility_name,
       strftime((SELECT max(first_day) FROM calendar_months) + to_months(ahead), '%Y-%m')
           AS forecast_month,
       slope, intercept, intercept + slope * (last_number + ahead) AS forecast_encounters
FROM lines
