SELECT month(pickup_date)::INT AS pickup_month, criterion, pickup_ts, dropoff_ts, distance_mi, duration_min
FROM (SELECT *, unnest(['distance', 'duration']) AS criterion FROM trips)
QUALIFY row_number() OVER (
    PARTITION BY pickup_month, criterion
    ORDER BY if(criterion = 'distance', distance_mi, duration_min) DESC, pickup_ts, dropoff_ts, distance_mi
) = 1
