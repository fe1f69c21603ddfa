SELECT source_file,
       pickup_date,
       revision,
       count(*) AS trips,
       sum(distance_mi)::DECIMAL(20, 2) AS total_distance_mi,
       sum(total_amount)::DECIMAL(20, 2) AS revenue
FROM current_trips
GROUP BY ALL
