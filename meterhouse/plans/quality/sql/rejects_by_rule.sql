SELECT rule_no, rejected_rows,
       ((rejected_rows * 2000000 + whole) // nullif(2 * whole, 0) * 0.0001)::DECIMAL(12, 4) AS rejected_pct
FROM (
    SELECT range::INT AS rule_no,
           (SELECT count(*) FROM raw WHERE raw.rule_no = range) AS rejected_rows,
           (SELECT count(*) FROM raw) AS whole
    FROM range(1, 9)
)
