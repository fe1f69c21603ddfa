SELECT tpep_pickup_datetime, tpep_dropoff_datetime, (micros * 0.000001)::DECIMAL(19, 6) AS elapsed_seconds
FROM raw
