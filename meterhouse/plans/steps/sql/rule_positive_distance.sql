SELECT source_file, trip_distance, passes[4] AS passes FROM raw
