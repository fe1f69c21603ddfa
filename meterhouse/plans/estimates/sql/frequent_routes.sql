SELECT pickup_zone_id,
       dropoff_zone_id,
       count(*) AS trips_estimate,
       (sum(count(*)) OVER ())::BIGINT AS routed_trips
FROM trips
WHERE pickup_zone_id IS NOT NULL AND dropoff_zone_id IS NOT NULL
GROUP BY pickup_zone_id, dropoff_zone_id
QUALIFY trips_estimate >= 0.002 * routed_trips
