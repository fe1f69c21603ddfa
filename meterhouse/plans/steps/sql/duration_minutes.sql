SELECT pickup_ts, dropoff_ts, duration_min FROM trips
