SELECT pickup_zone_id, dropoff_zone_id, pickup_ts, distance_mi,
       (quantile_cont(distance_mi::DOUBLE, 0.25) OVER route)::DECIMAL(12, 4) AS q1_mi,
       (quantile_cont(distance_mi::DOUBLE, 0.75) OVER route)::DECIMAL(12, 4) AS q3_mi
FROM trips
WHERE pickup_zone_id IS NOT NULL AND dropoff_zone_id IS NOT NULL
WINDOW route AS (PARTITION BY pickup_zone_id, dropoff_zone_id)
QUALIFY count(*) OVER route >= 8
    AND greatest(q1_mi - distance_mi, distance_mi - q3_mi) > 1.5 * (q3_mi - q1_mi)
