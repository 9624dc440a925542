WITH totals AS (
    SELECT primary_diagnosis_description, count(*) AS admissions,
           coalesce(sum(length_of_stay_days), 0)::BIGINT AS bed_days,
           coalesce(sum(total_charges::DECIMAL(18, 2)), 0)::DOUBLE AS total_charges,
           avg(length_of_stay_days) FILTER (length_of_stay_days > 0) AS avg_los
    FROM encounters
    WHERE encounter_type = 'Inpatient'
    GROUP BY ALL
), ranked AS (
    SELECT * EXCLUDE (avg_los),
           rank() OVER (ORDER BY bed_days DESC)::INT AS bed_days_rank,
           rank() OVER (ORDER BY total_charges DESC)::INT AS charges_rank,
           avg_los,
           (avg_los - avg(avg_los) OVER ()) / nullif(stddev_samp(avg_los) OVER (), 0) AS los_z
    FROM totals
)
SELECT *, los_z > 2 IS TRUE AS is_long_stay FROM ranked
