SELECT source_file, rule_no, count(*) AS row_count FROM raw GROUP BY ALL
