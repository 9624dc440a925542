SELECT table_name, column_name, null_count,
       round(null_count * 1000 / row_count) / 10 AS null_pct,
       CASE WHEN null_pct > 20 THEN 'red' WHEN null_pct > 5 THEN 'yellow' ELSE 'green' END AS grade
FROM gold_null_counts
WHERE null_count > 0
