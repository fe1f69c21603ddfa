SELECT source_file,
       (((sum(distance_mi) * 20000)::HUGEINT + count(*)) // (2 * count(*)) * 0.0001)::DECIMAL(12, 4)
           AS mean_distance_mi,
       (((sum(duration_min) * 200)::HUGEINT + count(*)) // (2 * count(*)) * 0.01)::DECIMAL(10, 2)
           AS mean_duration_min
FROM trips
GROUP BY source_file
