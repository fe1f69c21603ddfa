SELECT pickup_date,
       trips,
       trips - rides AS forgotten_meters,
       (((minutes * 200)::HUGEINT + trips) // (2 * trips) * 0.01)::DECIMAL(10, 2) AS mean_duration_min,
       (((ride_minutes * 200)::HUGEINT + rides) // nullif(2 * rides, 0) * 0.01)::DECIMAL(10, 2) AS mean_ride_min
FROM (
    SELECT pickup_date,
           count(*) AS trips,
           sum(duration_min) AS minutes,
           count(*) FILTER (is_ride) AS rides,
           sum(duration_min) FILTER (is_ride) AS ride_minutes
    FROM (SELECT *, duration_min <= 180 OR distance_mi * 20 >= duration_min AS is_ride FROM trips)
    GROUP BY pickup_date
)
