SELECT pickup_date,
       count(*) AS trips,
       (((sum(distance_mi) * 20000)::HUGEINT + count(*)) // (2 * count(*)) * 0.0001)::DECIMAL(12, 4)
           AS mean_distance_mi,
       sum(distance_mi)::DECIMAL(20, 2) AS total_distance_mi,
       (((sum(duration_min) * 200)::HUGEINT + count(*)) // (2 * count(*)) * 0.01)::DECIMAL(10, 2)
           AS mean_duration_min,
       sum(total_amount)::DECIMAL(20, 2) AS revenue
FROM trips
GROUP BY pickup_date
ORDER BY pickup_date
