SELECT 'raw' AS layer, source_file, count(*) AS row_count FROM raw GROUP BY source_file
UNION ALL
SELECT 'trusted', source_file, count(*) FROM trips GROUP BY source_file
