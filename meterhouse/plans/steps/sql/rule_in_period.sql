SELECT source_file, tpep_pickup_datetime, passes[3] AS passes FROM raw
