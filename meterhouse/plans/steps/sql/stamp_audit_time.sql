SELECT * EXCLUDE (micros, miles) FROM records WHERE revision > 0
