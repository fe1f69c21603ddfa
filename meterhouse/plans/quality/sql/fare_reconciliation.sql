SELECT vendor_id,
       (
           total_amount - list_sum([
               0, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
               improvement_surcharge, congestion_surcharge, airport_fee
           ])
       )::DECIMAL(14, 2) AS gap,
       count(*) AS trips,
       min(pickup_date) AS first_date,
       max(pickup_date) AS last_date
FROM trips
GROUP BY ALL
