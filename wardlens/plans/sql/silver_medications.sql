SELECT * REPLACE (
    CASE WHEN start_date ~ '\d{4}-\d\d-\d\d' THEN try_cast(start_date AS DATE) END AS start_date,
    CASE WHEN end_date ~ '\d{4}-\d\d-\d\d' THEN try_cast(end_date AS DATE) END AS end_date)
FROM medications
