SELECT source_file, tpep_pickup_datetime, trip_distance, total_amount FROM raw
