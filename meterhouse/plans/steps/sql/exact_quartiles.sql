SELECT source_file,
       quantile_cont(distance_mi::DOUBLE, 0.25)::DECIMAL(12, 4) AS q1_mi,
       quantile_cont(distance_mi::DOUBLE, 0.5)::DECIMAL(12, 4) AS median_mi,
       quantile_cont(distance_mi::DOUBLE, 0.75)::DECIMAL(12, 4) AS q3_mi
FROM trips
GROUP BY source_file
