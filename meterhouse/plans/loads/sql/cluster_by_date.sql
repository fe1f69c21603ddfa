SELECT pickup_ts, dropoff_ts, pickup_zone_id, distance_mi, total_amount, source_file
FROM trips
WHERE DATE '2022-06-17' IN (pickup_date, dropoff_date)
