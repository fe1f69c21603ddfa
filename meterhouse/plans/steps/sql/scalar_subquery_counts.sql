SELECT *, raw_rows - trusted_rows AS discarded_rows,
       ((discarded_rows * 2000000 + raw_rows) // nullif(2 * raw_rows, 0) * 0.0001)::DECIMAL(12, 4)
           AS discarded_pct
FROM (SELECT (SELECT count(*) FROM raw) AS raw_rows, (SELECT count(*) FROM trips) AS trusted_rows)
