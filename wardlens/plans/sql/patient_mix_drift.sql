WITH stays AS (
    SELECT f.* EXCLUDE (label, index_encounter_id, patient_id, discharge_month, discharge_quarter),
           discharge_date >= DATE '2025-10-01' AS is_later
    FROM features_point_in_time AS f
    JOIN encounters ON encounter_id = index_encounter_id
)
SELECT feature, avg(amount) FILTER (NOT is_later) AS earlier_mean,
       avg(amount) FILTER (is_later) AS later_mean,
       (later_mean - earlier_mean) / nullif(sqrt(
           (var_samp(amount) FILTER (NOT is_later) + var_samp(amount) FILTER (is_later)) / 2), 0)
           AS standardized_difference,
       coalesce(abs(standardized_difference) > 0.1, false) AS has_drifted
FROM (UNPIVOT stays ON COLUMNS(* EXCLUDE (is_later)) INTO NAME feature VALUE amount)
GROUP BY feature
