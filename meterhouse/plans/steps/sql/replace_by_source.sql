SELECT source_file,
       max(revision) AS revision,
       coalesce(max(delivered_rows) FILTER (revision = 0), 0) AS rows_before,
       arg_max(delivered_rows, revision) AS rows_after
FROM deliveries
GROUP BY source_file
HAVING max(revision) > 0
