SELECT count(*) AS trips,
       (((sum(distance_mi) * 20000)::HUGEINT + count(*)) // (2 * count(*)) * 0.0001)::DECIMAL(12, 4)
           AS mean_mi,
       stddev_samp(distance_mi)::DECIMAL(12, 4) AS stddev_mi,
       min(distance_mi) AS min_mi,
       quantile_cont(distance_mi::DOUBLE, 0.25)::DECIMAL(12, 4) AS q1_mi,
       quantile_cont(distance_mi::DOUBLE, 0.5)::DECIMAL(12, 4) AS median_mi,
       quantile_cont(distance_mi::DOUBLE, 0.75)::DECIMAL(12, 4) AS q3_mi,
       max(distance_mi) AS max_mi,
       (((sum(distance_km) * 20000)::HUGEINT + count(*)) // (2 * count(*)) * 0.0001)::DECIMAL(12, 4)
           AS mean_km,
       stddev_samp(distance_km)::DECIMAL(12, 4) AS stddev_km,
       min(distance_km) AS min_km,
       max(distance_km) AS max_km
FROM trips
