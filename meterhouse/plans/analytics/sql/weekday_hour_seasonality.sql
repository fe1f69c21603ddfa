SELECT isodow(pickup_date)::INT AS pickup_weekday,
       hour(pickup_ts)::INT AS pickup_hour,
       count(*) AS trips,
       (count(*) / if(pickup_weekday = 6, 53, 52))::DECIMAL(20, 4) AS trips_per_day,
       (((sum(distance_mi) * 20000)::HUGEINT + count(*)) // (2 * count(*)) * 0.0001)::DECIMAL(12, 4)
           AS mean_distance_mi,
       median(duration_min::DOUBLE)::DECIMAL(12, 4) AS median_duration_min
FROM trips
GROUP BY pickup_weekday, pickup_hour
