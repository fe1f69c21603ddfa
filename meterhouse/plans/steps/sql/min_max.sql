SELECT source_file,
       min(distance_mi) AS min_mi,
       max(distance_mi) AS max_mi,
       min(distance_km) AS min_km,
       max(distance_km) AS max_km
FROM trips
GROUP BY source_file
