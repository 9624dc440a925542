WITH totals AS (
    SELECT patient_id, count(*) AS total_encounters,
           sum(total_charges::DECIMAL(18, 2)) AS total, max(total_charges) AS largest_charge,
           row_number() OVER (ORDER BY total) AS place, count(*) OVER () AS n
    FROM encounters
    WHERE patient_id IS NOT NULL
    GROUP BY patient_id
    HAVING total IS NOT NULL
), fence AS (
    SELECT max(total) FILTER (place = ceil(n / 4)) AS q1,
           max(total) FILTER (place = ceil(3 * n / 4)) AS q3,
           q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM totals
)
SELECT patient_id, total_encounters, total::DOUBLE AS total_charges, largest_charge,
       (SELECT upper_fence::DOUBLE FROM fence) AS upper_fence
FROM totals
WHERE total > (SELECT upper_fence FROM fence)
