SELECT source_file,
       revision,
       delivered_rows,
       valid_rows,
       CASE WHEN failed THEN 'failed' WHEN valid_rows = 0 THEN 'cleared' ELSE 'replaced' END AS outcome,
       coalesce(
           lag(if(failed, NULL, valid_rows) IGNORE NULLS) OVER (PARTITION BY source_file ORDER BY revision), 0
       ) AS rows_before,
       if(failed, rows_before, valid_rows) AS rows_after
FROM deliveries
QUALIFY revision > 0
