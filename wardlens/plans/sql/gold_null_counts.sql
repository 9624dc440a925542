-- Rows and nulls for each column of the audited gold tables.
SELECT table_name, name AS column_name, row_count, row_count - value AS null_count
FROM (
    SELECT 'gold_readmissions' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM gold_readmissions
    UNION ALL BY NAME
    SELECT 'gold_ed_utilization' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM gold_ed_utilization
    UNION ALL BY NAME
    SELECT 'gold_encounter_summary' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM gold_encounter_summary
    UNION ALL BY NAME
    SELECT 'gold_alos' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM gold_alos
    UNION ALL BY NAME
    SELECT 'gold_financial' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM gold_financial
    UNION ALL BY NAME
    SELECT 'gold_population_health' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM gold_population_health
) UNPIVOT (value FOR name IN (COLUMNS(* EXCLUDE (table_name, row_count))))
