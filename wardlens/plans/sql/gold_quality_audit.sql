SELECT table_name, row_count, count(*)::INT AS column_count,
       (count(*) FILTER (null_count > 0))::INT AS null_columns,
       coalesce(round(max(null_count) * 1000 / nullif(row_count, 0)) / 10, 0) AS max_null_pct,
       CASE WHEN max_null_pct < 5 THEN 'ok' WHEN max_null_pct < 20 THEN 'warn' ELSE 'fail' END
           AS status
FROM gold_null_counts
GROUP BY table_name, row_count
