SELECT * EXCLUDE (micros, miles, passes, rule_no, valid)
         REPLACE (nullif(store_and_fwd_flag, '\N') AS store_and_fwd_flag)
FROM raw
