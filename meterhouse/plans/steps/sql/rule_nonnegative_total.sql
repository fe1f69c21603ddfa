SELECT source_file, total_amount, passes[7] AS passes FROM raw
