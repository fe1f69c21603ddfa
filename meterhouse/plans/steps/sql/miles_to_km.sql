SELECT trip_distance,
       round(miles, 2)::DECIMAL(10, 2) AS distance_mi,
       round(miles * 1.609344, 2)::DECIMAL(10, 2) AS distance_km
FROM raw
WHERE valid
