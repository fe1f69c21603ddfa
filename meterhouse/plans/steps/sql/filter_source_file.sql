SELECT source_file, count(*) AS raw_rows FROM raw GROUP BY source_file
