SELECT row_number() OVER (ORDER BY pickup_ts, pickup_zone_id NULLS LAST, dropoff_zone_id NULLS LAST)
           AS trip_no,
       pickup_ts, pickup_zone_id, dropoff_zone_id
FROM trips
