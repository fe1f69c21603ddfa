SELECT pickup_date, pickup_ts, dropoff_ts, distance_mi, distance_km, duration_min, total_amount
FROM trips
ORDER BY distance_mi DESC, pickup_ts, dropoff_ts, distance_km, total_amount
LIMIT 1
