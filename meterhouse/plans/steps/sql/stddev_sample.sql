SELECT source_file,
       stddev_samp(distance_mi)::DECIMAL(12, 4) AS stddev_mi,
       stddev_samp(distance_km)::DECIMAL(12, 4) AS stddev_km
FROM trips
GROUP BY source_file
