SELECT count(*) AS raw_rows,
       count(*) FILTER (valid) AS trusted_rows,
       raw_rows - trusted_rows AS discarded_rows,
       ((discarded_rows * 2000000 + raw_rows) // nullif(2 * raw_rows, 0) * 0.0001)::DECIMAL(12, 4)
           AS discarded_pct
FROM raw
