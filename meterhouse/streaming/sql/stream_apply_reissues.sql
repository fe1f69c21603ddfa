SELECT source_file, tpep_pickup_datetime::DATE AS pickup_date, revision, count(*) AS raw_rows
FROM (FROM records QUALIFY revision = max(revision) OVER (PARTITION BY source_file))
GROUP BY ALL
