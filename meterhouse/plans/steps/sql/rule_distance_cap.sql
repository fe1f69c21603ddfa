SELECT source_file, trip_distance, passes[5] AS passes FROM raw
