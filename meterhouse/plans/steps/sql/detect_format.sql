SELECT file_name,
       coalesce(octet_length(content), 0) AS size_bytes,
       coalesce(lower(hex(content))[:8], '') AS signature,
       CASE
           WHEN signature LIKE '1f8b%' THEN 'gzip'
           WHEN signature = hex('PAR1') THEN 'parquet'
           ELSE 'unknown'
       END AS file_format
FROM published_files
