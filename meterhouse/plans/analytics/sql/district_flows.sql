WITH flows AS (
    SELECT coalesce(origin.district, 'unknown') AS pickup_district,
           coalesce(destination.district, 'unknown') AS dropoff_district,
           count(*) AS trips,
           (((sum(distance_mi) * 20000)::HUGEINT + count(*)) // (2 * count(*)) * 0.0001)::DECIMAL(12, 4)
               AS mean_distance_mi,
           sum(distance_mi)::DECIMAL(20, 2) AS total_distance_mi,
           (((sum(duration_min) * 200)::HUGEINT + count(*)) // (2 * count(*)) * 0.01)::DECIMAL(10, 2)
               AS mean_duration_min,
           sum(total_amount)::DECIMAL(20, 2) AS revenue
    FROM trips
    LEFT JOIN zones AS origin ON origin.location_id = pickup_zone_id
    LEFT JOIN zones AS destination ON destination.location_id = dropoff_zone_id
    GROUP BY pickup_district, dropoff_district
)
SELECT * EXCLUDE (whole),
       ((trips * 2000000 + whole) // nullif(2 * whole, 0) * 0.0001)::DECIMAL(12, 4) AS share_pct
FROM (SELECT *, sum(trips) OVER (PARTITION BY pickup_district) AS whole FROM flows)
