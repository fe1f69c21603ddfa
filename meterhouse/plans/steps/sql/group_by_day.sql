SELECT pickup_date,
       source_file,
       count(*) AS trips,
       sum(distance_mi)::DECIMAL(20, 2) AS total_distance_mi,
       sum(duration_min)::DECIMAL(20, 2) AS total_duration_min,
       sum(total_amount)::DECIMAL(20, 2) AS revenue
FROM trips
GROUP BY pickup_date, source_file
