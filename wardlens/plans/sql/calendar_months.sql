-- Every month from the first encounter to the last, numbered from 0.
SELECT first_day, strftime(first_day, '%Y-%m') AS encounter_month,
       row_number() OVER (ORDER BY first_day) - 1 AS month_number
FROM (
    SELECT unnest(generate_series(date_trunc('month', min(encounter_date)), max(encounter_date),
                                  INTERVAL 1 MONTH)) AS first_day
    FROM encounters
)
