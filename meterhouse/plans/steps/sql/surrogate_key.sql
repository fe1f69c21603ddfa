SELECT source_file, pickup_ts, dropoff_ts FROM trips
