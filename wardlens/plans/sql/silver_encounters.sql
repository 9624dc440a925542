SELECT *,
       strftime(encounter_date, '%Y-%m') AS encounter_month,
       year(encounter_date)::INT AS encounter_year,
       quarter(encounter_date)::INT AS encounter_quarter,
       dayofweek(encounter_date)::INT + 1 AS day_of_week,
       dayofweek(encounter_date) IN (0, 6) IS TRUE AS is_weekend,
       CASE WHEN length_of_stay_days = 0 THEN 'Same Day'
            WHEN length_of_stay_days <= 2 THEN 'Short (1-2 days)'
            WHEN length_of_stay_days <= 5 THEN 'Medium (3-5 days)'
            WHEN length_of_stay_days <= 10 THEN 'Long (6-10 days)'
            ELSE 'Extended (>10 days)' END AS los_category
FROM encounters
