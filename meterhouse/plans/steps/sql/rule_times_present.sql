SELECT source_file, tpep_pickup_datetime, tpep_dropoff_datetime, passes[1] AS passes FROM raw
