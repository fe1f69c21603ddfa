SELECT source_file, tpep_pickup_datetime, tpep_dropoff_datetime, trip_distance, passes[8] AS passes FROM raw
