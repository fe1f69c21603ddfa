SELECT source_file,
       ((count(*) FILTER (NOT valid) * 2000000 + count(*)) // nullif(2 * count(*), 0) * 0.0001)::DECIMAL(12, 4)
           AS discarded_pct
FROM raw
GROUP BY source_file
