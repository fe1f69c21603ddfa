SELECT row_number() OVER (
           ORDER BY trip_distance DESC, tpep_pickup_datetime, tpep_dropoff_datetime, raw.total_amount
       )::INT AS place,
       tpep_pickup_datetime AS pickup_ts,
       round(miles, 2)::DECIMAL(10, 2) AS distance_mi,
       ((micros + 300000) // 600000 * 0.01)::DECIMAL(10, 2) AS duration_min,
       ((floor(miles * 720000000000)::HUGEINT + micros) // (2 * micros) * 0.01)::DECIMAL(12, 2) AS speed_mph,
       total_amount::VARCHAR::DECIMAL(20, 2) AS total_amount
FROM raw
WHERE rule_no = 8
QUALIFY place <= 20
