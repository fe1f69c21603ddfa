SELECT DISTINCT * EXCLUDE (source_file, micros, miles, passes, rule_no, valid) FROM raw
