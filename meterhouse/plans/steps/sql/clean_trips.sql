SELECT * EXCLUDE (micros, miles, passes, rule_no, valid) FROM raw WHERE valid
