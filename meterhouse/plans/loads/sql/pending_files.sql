SELECT file_name,
       regexp_replace(file_name, '\.gz$', '') AS source_file,
       file_name[22:23]::INT AS file_month,
       file_name IN (SELECT file_name FROM landed_files) AS archive_left
FROM published_files
WHERE regexp_matches(file_name, '^yellow_tripdata_2022-(0[1-9]|1[0-2])')
  AND source_file NOT IN (SELECT file_name FROM landed_files)
