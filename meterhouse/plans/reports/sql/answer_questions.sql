SELECT count(*) AS total_trips,
       count(*) FILTER (pickup_date = DATE '2022-06-17') AS started,
       count(*) FILTER (dropoff_date = DATE '2022-06-17') AS ended,
       count(*) FILTER (pickup_date = DATE '2022-06-17' AND dropoff_date = pickup_date) AS started_and_ended,
       first(pickup_date ORDER BY distance_mi DESC, pickup_ts) AS longest_distance_date,
       first(pickup_date ORDER BY duration_min DESC, pickup_ts) AS longest_duration_date,
       (((sum(distance_mi) * 20000)::HUGEINT + count(*)) // (2 * count(*)) * 0.0001)::DECIMAL(12, 4)
           AS mean_mi,
       stddev_samp(distance_mi)::DECIMAL(12, 4) AS stddev_mi,
       min(distance_mi) AS min_mi,
       quantile_cont(distance_mi::DOUBLE, 0.25)::DECIMAL(12, 4) AS q1_mi,
       quantile_cont(distance_mi::DOUBLE, 0.5)::DECIMAL(12, 4) AS median_mi,
       quantile_cont(distance_mi::DOUBLE, 0.75)::DECIMAL(12, 4) AS q3_mi,
       max(distance_mi) AS max_mi
FROM trips
