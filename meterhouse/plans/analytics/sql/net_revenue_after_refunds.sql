WITH numbered AS (
    SELECT *,
           row_number() OVER (
               PARTITION BY valid, vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime,
                            pu_location_id, do_location_id, total_amount
           ) AS copy_no
    FROM raw
),
paired AS (
    SELECT tpep_pickup_datetime::DATE AS pickup_date,
           total_amount::VARCHAR::DECIMAL(10, 2) AS amount,
           refund.source_file IS NOT NULL AS refunded
    FROM (FROM numbered WHERE valid) AS trip
    LEFT JOIN (
        SELECT * REPLACE (-total_amount AS total_amount) FROM numbered WHERE total_amount < 0
    ) AS refund USING (
        vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime, pu_location_id, do_location_id,
        total_amount, copy_no
    )
)
SELECT pickup_date,
       count(*) AS trips,
       sum(amount)::DECIMAL(20, 2) AS gross_revenue,
       count(*) FILTER (refunded) AS refunded_trips,
       sum(if(refunded, amount, 0))::DECIMAL(20, 2) AS refunded_amount,
       sum(if(refunded, 0, amount))::DECIMAL(20, 2) AS net_revenue
FROM paired
GROUP BY pickup_date
