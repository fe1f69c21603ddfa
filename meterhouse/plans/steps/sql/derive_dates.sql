SELECT pickup_ts, dropoff_ts, pickup_date, dropoff_date FROM trips
