SELECT pickup_date,
       row_number() OVER (
           PARTITION BY pickup_date ORDER BY distance_mi DESC, pickup_ts, dropoff_ts, total_amount
       )::INT AS place,
       pickup_ts, distance_mi, duration_min, total_amount
FROM trips
QUALIFY place <= 3
