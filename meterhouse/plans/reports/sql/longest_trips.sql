SELECT criterion, pickup_date, pickup_ts, dropoff_ts, distance_mi, distance_km, duration_min, total_amount
FROM (SELECT *, unnest(['distance', 'duration']) AS criterion FROM trips)
QUALIFY row_number() OVER (
    PARTITION BY criterion
    ORDER BY if(criterion = 'distance', distance_mi, duration_min) DESC,
             pickup_ts, dropoff_ts, distance_mi, distance_km, duration_min, total_amount
) = 1
