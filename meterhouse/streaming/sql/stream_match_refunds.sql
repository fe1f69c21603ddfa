SELECT vendor_id,
       tpep_pickup_datetime AS pickup_ts,
       tpep_dropoff_datetime AS dropoff_ts,
       pu_location_id AS pickup_zone_id,
       do_location_id AS dropoff_zone_id,
       abs(total_amount) AS amount,
       count(*) FILTER (total_amount > 0) AS charges,
       count(*) FILTER (total_amount < 0) AS refunds
FROM raw
WHERE COLUMNS(['vendor_id', 'micros', 'pu_location_id', 'do_location_id']) IS NOT NULL
GROUP BY ALL
HAVING charges > 0 AND refunds > 0
